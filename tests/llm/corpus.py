"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "!!! ??? ...",
    "\ufeffİstanbul ǅ straße ſ K 😀 𝒳 e\u0301 \x00 \x1c \x85 \xa0 \u2028 漢字。かな",
    "tie a",
    "ti ea",
]

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "locator",
    "kept",
    "score",
    "digest",
    "class",
    "node",
    "row_no",
    "count",
    "a.b",
)


def generate_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return [
        word_id.translate(str.maketrans("0123456789", "aeioulmnrs"))
        for word_id in word_ids
    ]


def with_edge_case_rows(texts: Sequence[str | None]) -> list[Document]:
    """Assign ids from 0 and append edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, rows[0][1]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(partitions)
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
