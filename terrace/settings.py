"""Size thresholds for choosing execution plans. Each can be set like any Spark property.

These settings do not affect results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer configuration property of the Spark session."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size, in bytes, of a DataFrame to broadcast.
BROADCAST_BYTES = Setting("spark.terrace.broadcastBytes", 64 * 1024 * 1024)

# Hot key detection samples at most one in this many rows.
SAMPLE_INTERVAL = Setting("spark.terrace.probeInterval", 10_000)

# A merge fully rewrites any table with fewer rows than this, regardless of batch size.
MIN_PATCHED_ROWS = Setting("spark.terrace.minPatchedRows", 5_000_000)

# Approximate maximum rows per bucket of a large table, and therefore per merge task.
ROWS_PER_BUCKET = Setting("spark.terrace.rowsPerBucket", 1_000_000)

# Built-in Spark setting, which the library uses to decide how much data would overload one task.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
