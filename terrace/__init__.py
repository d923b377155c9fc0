"""Terrace builds and maintains medallion tables (Bronze, Silver, Gold) on Apache Spark.

``functions`` are column expressions, ``operators`` are DataFrame transformations, ``sources``
read and write storage, ``plans`` and ``streaming`` are the jobs built from them, and ``queries``
run those jobs on a directory of input tables.
"""

from terrace.sources.versioned import VersionedTable
from terrace.spec import TableSpec

__all__ = ["TableSpec", "VersionedTable"]
