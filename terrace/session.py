"""Spark session configuration for the CLI. Library calls work with any session."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same plans for every batch, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # HotSpot does not JIT-compile methods above this size, which wide tables would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the library's config. The caller sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)
