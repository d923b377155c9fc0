"""Secrets in texts: known shapes, and tokens that cannot be told from random data.

Every long token of mixed symbols is put through the tests of ``randomness``. Over the whole
corpus, the procedure of Benjamini and Hochberg then clears those that are shown not to be random,
apart for each encoding and band of lengths; the others are reported. So the bar is high among
tokens that are mostly identifiers, and low among those that are mostly keys.

All work is done by built-in functions, and only a histogram of bounded size is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    floor,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    struct,
    transform,
    try_element_at,
    when,
)

from terrace.functions.arrays import let
from terrace.llm.documents import doc_id, text_or_empty
from terrace.llm.randomness import run_randomness_tests
from terrace.llm.spans import find_regex_spans, of_kind, sorted_by
from terrace.sources.filesystem import ScratchDirectory

KNOWN_KINDS = ("assign", "access", "hex")
RANDOM = "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX = "[0-9a-f]{32,}"

_MIN_TOKEN_LENGTH = 20
_SYMBOL = r"[\w+/-]"
# A whole run of symbols in which a digit touches a letter, or a capital follows a small letter.
_TOKEN = (
    f"(?<!{_SYMBOL})(?={_SYMBOL}{{{_MIN_TOKEN_LENGTH}}})"
    f"(?={_SYMBOL}*?(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z])){_SYMBOL}++={{0,2}}"
)

# P-values are rounded up to a grid of this many grades per halving.
_BINS_PER_BIT = 8


def _match_known_patterns(text: Column) -> Column:
    def is_long(span: Column) -> Column:
        return (
            length(regexp_extract(span["value"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    may_assign = text.contains("=") | text.contains(":")
    found = (
        when(
            may_assign, F.filter(find_regex_spans(text, _ASSIGNMENT), is_long)
        ).otherwise(array()),
        find_regex_spans(text, _ACCESS_KEY),
        find_regex_spans(text, _HEX),
    )
    spans = concat(*map(of_kind, found, KNOWN_KINDS))
    return transform(spans, lambda span: span.dropFields("value"))


def _score_token_randomness(text: Column) -> Column:
    """Spans with their ``stratum`` and the ``grade`` of their p-value; higher is less random."""

    def tested(span: Column, token: Column) -> Column:
        band = floor(log2(length(token) / _MIN_TOKEN_LENGTH)).alias("band")
        return let(
            run_randomness_tests(token),
            lambda result: struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                struct(result["encoding"].alias("encoding"), band).alias("stratum"),
                floor(F.abs(log2(result["p_value"])) * _BINS_PER_BIT).alias("grade"),
            ),
        )

    def unpadded(span: Column) -> Column:
        return let(replace(span["value"], lit("=")), lambda token: tested(span, token))

    tokens = transform(find_regex_spans(text, _TOKEN), unpadded)
    return F.filter(tokens, lambda token: token["grade"].isNotNull())


def _compute_nonrandom_thresholds(tokens: DataFrame, false_clearances: float) -> Column:
    """A map from stratum to the lowest grade that is cleared there, if any is.

    It has an entry for at most each encoding and doubling of length.
    """
    stratum = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum.orderBy(desc("grade"))) / F.sum("count").over(
        stratum
    )
    level = false_clearances / F.pow(4.0, "stratum.band")
    cutoffs = (
        tokens.groupBy("stratum", "grade")
        .count()
        .withColumn("allowance", level * rank)
        .where(F.pow(2.0, -col("grade") / _BINS_PER_BIT) <= col("allowance"))
        .groupBy(col("stratum").cast("string"))
        .agg(F.min("grade"))
        .collect()
    )
    entries = (lit(part) for cutoff in cutoffs for part in cutoff)
    return create_map(*entries).cast("map<string, bigint>")


def find_secrets(docs: DataFrame, false_clearances: float = 0.05) -> DataFrame:
    """For each document, its ``secrets``: spans of some ``kind``, in order of start.

    A random token is reported also if it has a known shape. Null and empty texts have no spans.
    The secrets themselves are neither returned nor stored.

    Args:
        false_clearances: The false discovery rate among the shortest tokens: the expected share
            of random ones among those cleared. Each doubling of length makes the tests sharper,
            and divides the rate by four.
    """
    text = col("text")
    scanned = ScratchDirectory(docs.sparkSession).store(
        docs.select(doc_id(), text_or_empty().alias("text")).select(
            "doc_id",
            _match_known_patterns(text).alias("known"),
            _score_token_randomness(text).alias("tokens"),
        )
    )
    cleared_from = _compute_nonrandom_thresholds(
        scanned.select(inline("tokens")), false_clearances
    )

    def is_suspect(token: Column) -> Column:
        cutoff = try_element_at(cleared_from, token["stratum"].cast("string"))
        return coalesce(token["grade"] < cutoff, lit(True))

    suspects = transform(
        F.filter("tokens", is_suspect),
        lambda token: token.dropFields("stratum", "grade"),
    )
    secrets = sorted_by(
        concat("known", of_kind(suspects, RANDOM)), lambda span: span["start"]
    )
    return scanned.select("doc_id", secrets.alias("secrets"))
