"""Fuzzy matching and spelling correction over a vocabulary of names.

A vocabulary has one row per ``word`` (and context, if any) with its ``count``. Cost scales with
the total length of the distinct names, not with the source row count. Exploded rows refer to a
word by its ``word_id``, so words of any length are supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    length,
    md5,
    split,
    struct,
    unhex,
)

from terrace.functions.arrays import prefix_hashes
from terrace.functions.text import edit_signatures, prefix_suffix_hashes
from terrace.operators.skew import skew_join
from terrace.sources.filesystem import ScratchDirectory

# How many times more frequent a spelling must be for another to count as a misspelling of it.
DOMINANCE_RATIO = 4

# A spelling with at most this many occurrences is treated as a possible typo.
_RARE_COUNT = 2

# A known name followed by at least this many extra words is treated as having pasted text.
_MAX_CONCATENATED_WORDS = 4

# Longer words get signatures only if they share a half (prefix or suffix) with another word, as
# words one edit apart always do. This optimisation does not affect the results.
_MAX_SHORT_WORD_LENGTH = 40


def _with_word_id(vocab_df: DataFrame) -> DataFrame:
    return vocab_df.withColumn("word_id", unhex(md5("word")))


def with_signatures(vocab_df: DataFrame) -> DataFrame:
    """Explode to one row per word and signature. A signature has at most one word per character."""
    return vocab_df.withColumn("signature", explode_outer(edit_signatures(col("word"))))


def _filter_neighbour_candidates(vocab_df: DataFrame) -> DataFrame:
    is_short = length("word") <= _MAX_SHORT_WORD_LENGTH
    is_long_enough = length("word") >= _MAX_SHORT_WORD_LENGTH
    affixes_df = vocab_df.where(is_long_enough).select(
        "word_id", explode(prefix_suffix_hashes(col("word")))
    )
    shared_df = affixes_df.groupBy("col").agg(
        expr("min(word_id) != max(word_id) AS is_shared")
    )
    candidates_df = skew_join(
        affixes_df, shared_df.where("is_shared"), ["col"], "left_semi"
    )
    long_words_df = vocab_df.where(~is_short).join(
        candidates_df, "word_id", "left_semi"
    )
    return vocab_df.where(is_short).unionByName(long_words_df)


def _with_best_neighbour(vocab_df: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    """Add ``best``: the ``count`` and ``word_id`` of the most frequent word within one edit."""
    current_word = struct("count", "word_id")
    signature_window = Window.partitionBy("signature", *context_cols)
    neighbours_df = (
        with_signatures(_filter_neighbour_candidates(vocab_df))
        .select(
            *context_cols,
            "word_id",
            F.max(current_word).over(signature_window).alias("best"),
        )
        .where("best.word_id != word_id")
        .groupBy(*context_cols, "word_id")
        .agg(F.max("best").alias("best"))
    )
    joined_df = vocab_df.join(neighbours_df, [*context_cols, "word_id"], "left")
    return joined_df.withColumn("best", coalesce("best", current_word))


def find_canonical_spellings(
    vocab_df: DataFrame, context_cols: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Return each word's canonical spelling ID (``usual``) and its total count (``usual_count``).

    A word maps to its best neighbour if the neighbour is far more frequent, or if the word is too
    rare to be reliable. Two rare variants thus share an ID, though neither is known to be correct.
    """
    use_neighbour_sql = (
        f"best.count >= {DOMINANCE_RATIO} * count OR count <= {_RARE_COUNT}"
    )
    # Each window partition contains only words within one edit of its canonical spelling.
    total_count = F.sum("count").over(Window.partitionBy(*context_cols, "usual"))
    return (
        _with_best_neighbour(scratch.store(_with_word_id(vocab_df)), context_cols)
        .withColumn(
            "usual", expr(f"hex(if({use_neighbour_sql}, best.word_id, word_id))")
        )
        .select(*context_cols, "word", "usual", total_count.alias("usual_count"))
    )


def _with_prefix_matches(vocab_df: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    """Match words with trailing text to each known prefix (``best``) at least as frequent."""
    hashed_df = vocab_df.withColumn("openings", prefix_hashes(split("word", " ")))
    lookup_df = hashed_df.selectExpr(
        *context_cols,
        "element_at(openings, -1) AS opening",
        "struct(count, word_id) AS best",
    )
    prefixes_sql = f"slice(openings, 2, greatest(size(openings) - 1 - {_MAX_CONCATENATED_WORDS}, 0))"
    prefixes_df = hashed_df.selectExpr(
        *context_cols, "word_id", "count", f"explode({prefixes_sql}) AS opening"
    )
    return skew_join(prefixes_df, lookup_df, [*context_cols, "opening"], "inner").where(
        "best.count >= count"
    )


def find_corrections(
    vocab_df: DataFrame, context_cols: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Return misspellings per context with their correction (``meant``) and error type (``fault``).

    The error type is 'typo' if a far more frequent word is one edit away; for a word seen only
    once, any more frequent neighbour qualifies. It is 'pasted_text' if the word is a known name
    followed by several extra words.
    """
    words_df = scratch.store(_with_word_id(vocab_df))
    keys = [*context_cols, "word_id"]
    typos_df = _with_best_neighbour(words_df, context_cols).where(
        f"best.count >= {DOMINANCE_RATIO} * count OR count = 1 AND best.count > 1"
    )
    best_matches_df = scratch.store(
        typos_df.selectExpr(*keys, "best", "'typo' AS fault")
        .union(
            _with_prefix_matches(words_df, context_cols).selectExpr(
                *keys, "best", "'pasted_text'"
            )
        )
        .groupBy(*keys)
        .agg(F.max(struct("best", "fault")).alias("choice"))
        .join(words_df, keys)
        .select(*context_cols, "word", "choice.best.word_id", "choice.fault")
    )
    corrections_df = skew_join(
        best_matches_df, words_df.selectExpr(*keys, "word AS meant"), keys, "inner"
    )
    return corrections_df.select(*context_cols, "word", "meant", "fault")
