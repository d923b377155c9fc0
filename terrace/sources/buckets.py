"""Bucketing for plain directories, so that a large table can join a batch without being shuffled.

Spark only supports bucketing through its catalog, so directories are registered as a randomly
named external table for the duration of a write or merge. Dropping that table leaves the files
intact, and other readers treat them as ordinary Parquet.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrace import settings
from terrace.functions.names import to_ddl, listed
from terrace.sources.filesystem import HadoopDirectory

# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 65_536

# With fewer buckets, a merge would have too little parallelism to gain from avoiding the shuffle.
_MIN_BUCKETS = 8

_STORED_BYTES_PER_VALUE = 4
_UNKNOWN_SIZE = 2**63 - 1


def choose_bucket_count(spark: SparkSession, row_count: int, current: int = 0) -> int:
    """Return the bucket count for a table with ``current`` buckets, or 0 if too small to bucket.

    A growing table is rebucketed only once its buckets reach twice their target size.
    """
    full_buckets = row_count // settings.ROWS_PER_BUCKET.of(spark)
    target = min(1 << full_buckets.bit_length(), _MAX_BUCKETS)
    return target if target >= _MIN_BUCKETS and target > 2 * current else current


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count from the source file sizes without running a Spark job."""
    leaf_plans = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaf_plans.apply, range(leaf_plans.size()))
    stats = (
        (source.stats().sizeInBytes(), source.output().size()) for source in sources
    )
    bytes_per_column = (
        size // num_columns
        for size, num_columns in stats
        if num_columns and size < _UNKNOWN_SIZE
    )
    return max(bytes_per_column, default=0) // _STORED_BYTES_PER_VALUE


def repartition_by_bucket(
    df: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition to one partition per bucket, or return ``df`` unchanged if ``buckets`` is 0.

    Spark skips the shuffle if the data is already partitioned this way.
    """
    return df.repartition(buckets, *keys) if buckets else df


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"terrace_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    buckets: int,
    partition_by: str | None = None,
) -> None:
    """Write a DataFrame that is already partitioned by bucket, so each task writes one bucket."""
    spark = df.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = df.write.bucketBy(buckets, *keys).sortBy(*keys)
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=partition_by,
            path=HadoopDirectory(spark, path).uri,
        )


@contextmanager
def read_bucketed(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Mapping[str, str],
    keys: Sequence[str],
    buckets: int,
) -> Iterator[DataFrame]:
    """Read bucketed directories with one partition per bucket.

    The DataFrame is only valid inside the ``with`` block.
    """
    locations = [HadoopDirectory(spark, path).uri for path in paths]
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(columns)}, _folder int) USING parquet
            PARTITIONED BY (_folder) CLUSTERED BY ({listed(keys)}) INTO {buckets} BUCKETS
            LOCATION ?""",
            locations[:1],
        )
        for index, location in enumerate(locations):
            spark.sql(
                f"ALTER TABLE {table_name} ADD PARTITION (_folder = {index}) LOCATION ?",
                [location],
            )
        yield spark.table(table_name).drop("_folder")
