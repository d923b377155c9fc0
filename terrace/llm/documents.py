"""Document schema conventions and filtering helpers shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
invalid UTF-8 bytes as U+FFFD. Ids may be null or duplicated: every input row produces an output
row, and rows with the same id and text get the same result. Other columns are ignored regardless
of name, and filters pass them through unchanged. Empty input produces empty output.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from terrace.operators.skew import broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

NUM_FOLDS = 5


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def locator() -> Column:
    """Build a row key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    fields = (
        isnull("doc_id").alias("no_id"),
        doc_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return struct(*fields).alias("locator")


def is_in_fold(fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``NUM_FOLDS`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, *, once: bool
) -> DataFrame:
    """Return the rows of ``docs`` flagged as kept, preserving all columns.

    Only the keys to drop or deduplicate are joined to the documents, so texts are not shuffled as
    long as those keys are small enough to broadcast.

    Args:
        keep_flags: A ``locator`` and a ``kept`` flag for each row of ``docs``.
        once: Whether to deduplicate rows with the same id and text.
    """
    key_col, keep_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("locator", "stays")
    )
    affected_keys, size = ScratchDirectory(docs.sparkSession).store_sized(
        keep_flags.groupBy("locator", "kept")
        .count()
        .where("NOT kept OR count > 1" if once else "NOT kept")
        .select(col("locator").alias(key_col), col("kept").alias(keep_col))
    )
    flagged_docs = broadcast_or_skew_join(
        docs.withColumn(key_col, locator()), affected_keys, [key_col], size=size
    )
    kept_docs = flagged_docs.where(isnull(keep_col))
    if once and not affected_keys.where(keep_col).isEmpty():
        kept_docs = kept_docs.union(
            flagged_docs.where(keep_col).dropDuplicates([key_col])
        )
    return kept_docs.drop(key_col, keep_col)
