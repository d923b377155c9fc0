"""Run this package's vectorised code inside Spark tasks, on size-bounded slices of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from terrace.llm.documents import text_or_empty
from terrace.sources.filesystem import ScratchDirectory

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

_ARCHIVE_NAME = "terrace-modules.zip"
_ADD_PY_FILE_LOCK = threading.Lock()


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(resources.files("terrace"), "terrace"):
            archive.writestr(name, source)
    return buffer.getvalue()


def configure_executors(spark: SparkSession) -> None:
    """Ship the library to executors so it need not be installed, and limit the Arrow batch size.

    Executors hold several off-heap copies of each text batch, which is costly at Spark's default
    size. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    with _ADD_PY_FILE_LOCK:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            scratch = ScratchDirectory(spark)
            scratch.create_file(_ARCHIVE_NAME, _zip_library())
            spark.sparkContext.addPyFile(f"{scratch.uri}/{_ARCHIVE_NAME}")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, exceeding ``slice_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF.

    ``func`` must return one value per text. Only the text column is sent to Python. The UDF is
    marked nondeterministic solely to stop the optimiser from copying it into a filter and
    evaluating it twice.
    """
    configure_executors(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts, slice_bytes))

    return arrow_udf(process_batches, return_type).asNondeterministic()(text_or_empty())
