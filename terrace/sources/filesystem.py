"""Helpers for small files and scratch directories on any file system that Spark supports."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from terrace.errors import TerraceError
from terrace.operators.skew import broadcast_size

CHECKPOINT_DIR = "spark.checkpoint.dir"


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Accepts any URI that Spark does."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether this path is a directory with an entry matching the glob pattern."""
        return self._fs.isDirectory(self._path) and bool(
            self._fs.globStatus(self._child(pattern))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, contents: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        created = self.rename(temp_name, name)
        if not created:
            self._fs.delete(self._child(temp_name), False)
        return created

    def create_text(self, name: str, text: str) -> bool:
        return self.create_file(name, text.encode())

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or directory. Return False if the destination already exists."""
        return not self.has(new_name) and self._fs.rename(
            self._child(name), self._child(new_name)
        )


def get_shared_temp_location(spark: SparkSession) -> str:
    """Return the checkpoint directory, for intermediate data that must survive executor loss.

    In local mode, fall back to the system temp directory if none is configured.
    """
    location = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return location.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise TerraceError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class ScratchDirectory(HadoopDirectory):
    """A unique temporary directory under the shared temp location.

    It is deleted when the ``with`` block exits or, if used without one, on application shutdown.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.location = f"{get_shared_temp_location(spark)}/terrace-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back to truncate its lineage."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count, computed in the same pass."""
        observation = Observation()
        materialised_df = self.store(
            df.observe(observation, expr("count(*) AS row_count"))
        )
        return materialised_df, observation.get["row_count"]

    def store_sized(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the broadcast size in bytes, computed in the same pass."""
        observation = Observation()
        materialised_df = self.store(df.observe(observation, broadcast_size(df)))
        return materialised_df, observation.get["size"]
