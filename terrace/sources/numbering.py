"""Assign row numbers to text files while still reading them as parallel input splits.

Spark reads a large file as multiple splits whose starting line numbers are unknown. Rows are
therefore materialised with an ordinal that is consecutive within each split, and each split's
offset is computed from the row counts of the preceding splits. The rows are never sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from terrace.operators.skew import broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

FILE_PATH = "file_path"
_SPLIT = [FILE_PATH, "_split_start"]

# Compact join key that keeps file paths out of the offsets table: the task's partition ID, plus
# a hash that only needs to be unique among the few splits read by that task.
_SPLIT_ID = ["_task", "_split_hash"]


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's file path and split offset. ``df`` must come directly from a file source."""
    return df.select(
        "*",
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("_split_start"),
    )


def number_rows(
    df: DataFrame, scratch: ScratchDirectory, files_df: DataFrame | None = None
) -> DataFrame:
    """Assign 1-based row numbers to ``with_file_metadata`` output that is still in scan order.

    Adds ``file_id`` (the file's rank by path), ``line_no`` (the row number within the file)
    and ``position`` (the global row number).

    Args:
        files_df: The ``file_path`` of every input file. If given, each empty file gets a null row.
    """
    split_metadata = {
        "_task": spark_partition_id(),
        "_split_hash": xxhash64(*_SPLIT),
        "_ordinal": monotonically_increasing_id(),
    }
    materialised_df = scratch.store(df.withColumns(split_metadata))
    splits_df = materialised_df.groupBy(*_SPLIT, *_SPLIT_ID).agg(
        F.min("_ordinal").alias("_first"), count("*").alias("_size")
    )
    if files_df is not None:
        splits_df = scratch.store(splits_df)
        empty_files_df = files_df.join(splits_df, FILE_PATH, "left_anti").selectExpr(
            FILE_PATH, "-1 AS _task", f"xxhash64({FILE_PATH}) AS _split_hash"
        )
        splits_df = splits_df.unionByName(
            empty_files_df.selectExpr("*", "0L AS _first", "1L AS _size"), True
        )
        materialised_df = materialised_df.unionByName(
            empty_files_df.selectExpr("*", "0L AS _ordinal"), True
        )
    # These windows process one row per split, so they are no larger than Spark's own input listing.
    file_window = Window.partitionBy(FILE_PATH).orderBy("_split_start")
    global_window = Window.orderBy(*_SPLIT)
    last_ordinal = col("_size") + col("_first") - 1
    offsets_df = splits_df.select(
        *_SPLIT_ID,
        dense_rank().over(Window.orderBy(FILE_PATH)).cast("bigint").alias("file_id"),
        (F.sum("_size").over(file_window) - last_ordinal).alias("_to_line_no"),
        (F.sum("_size").over(global_window) - last_ordinal).alias("_to_position"),
    )
    offsets_df, size_bytes = scratch.store_sized(offsets_df)
    return broadcast_or_skew_join(
        materialised_df, offsets_df, _SPLIT_ID, "inner", size=size_bytes
    ).select(
        *(name for name in df.columns if name != "_split_start"),
        "file_id",
        (col("_ordinal") + col("_to_line_no")).alias("line_no"),
        (col("_ordinal") + col("_to_position")).alias("position"),
    )
