"""Hot key detection and skew-aware joins that spread a key's rows across tasks."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from terrace import settings
from terrace.functions.comparison import count_below
from terrace.functions.literals import MICROSECOND_TIMESTAMP_OPTIONS
from terrace.functions.names import listed

_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLES = 32_768
_HOT_KEY_MIN_HITS = 4
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class HotKeys:
    """Column expressions for partitioning rows with hot keys.

    Attributes:
        is_hot: True for rows with a hot key.
        span: Range bucket index that splits a hot key's rows into ordered buckets of similar
            size; null for other keys. Rows with equal ordering values share a bucket.
        has_crowded_ties: Whether any group of rows tied on key and order is too large for one task.
    """

    is_hot: Column
    span: Column
    has_crowded_ties: bool


def can_have_hot_keys(spark: SparkSession, row_count: int) -> bool:
    """Return whether there are enough rows for a key with a third of them to count as hot."""
    return row_count >= 3 * _HOT_KEY_MIN_HITS * settings.SAMPLE_INTERVAL.of(spark)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotKeys | None:
    """Sample ``df`` for keys large enough to skew a task. Return None if there are none.

    Counts the rows, then scans the key and ordering columns to collect a bounded sample, which is
    embedded as literals. The sample only affects partitioning, never the results, and a retried
    task partitions its rows exactly as the failed attempt did.
    """
    spark, row_count = df.sparkSession, df.count()
    if not can_have_hot_keys(spark, row_count):
        return None
    sample_size = min(
        row_count // settings.SAMPLE_INTERVAL.of(spark),
        _SAMPLES_PER_PARTITION * settings.SHUFFLE_PARTITIONS.of(spark),
        _MAX_SAMPLES,
    )
    key_hash = xxhash64(*keys)
    position = struct(key_hash.alias("_key"), *order_by)
    positions_df = df.select(position.alias("position"))
    sample_df = positions_df.sample(fraction=sample_size / row_count, seed=0)
    samples = sample_df.select(
        "position._key", to_json("position", MICROSECOND_TIMESTAMP_OPTIONS)
    ).collect()
    key_counts = Counter(key for key, _ in samples)
    hot_hashes = {
        key for key, count in key_counts.items() if count >= _HOT_KEY_MIN_HITS
    }
    if not hot_hashes:
        return None
    bounds = Counter(
        position_json for key, position_json in samples if key in hot_hashes
    )
    bounds_type = ArrayType(positions_df.schema["position"].dataType)
    sorted_bounds = sort_array(
        from_json(
            lit(f"[{','.join(bounds)}]"), bounds_type, MICROSECOND_TIMESTAMP_OPTIONS
        )
    )
    is_hot = key_hash.isin(sorted(hot_hashes))
    return HotKeys(
        is_hot=is_hot,
        span=when(is_hot, count_below(position, sorted_bounds, len(bounds))),
        has_crowded_ties=max(bounds.values()) > 1,
    )


def broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate expression, named ``size``, estimating the broadcast size in bytes."""
    row_size_sql = (
        f"octet_length(string(struct({listed(df.columns)}))) + {_ROW_OVERHEAD_BYTES}"
    )
    return expr(f"coalesce(sum({row_size_sql}), 0) AS size")


def estimate_size_bytes(df: DataFrame) -> int:
    """Compute the ``broadcast_size`` of ``df``. Triggers a separate scan."""
    return df.agg(broadcast_size(df)).first().size


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    return size <= settings.BROADCAST_BYTES.of(spark)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` of any size that has at most one row per key.

    Rows with hot keys use a broadcast join. The broadcast stays small, with one row per hot key
    and a bounded number of hot keys. All other rows use a shuffle join. Both sides are then read
    twice, so materialise intermediate results in a long chain of joins. The join keys must have
    the same types on both sides.

    Args:
        probe: DataFrame to sample for hot keys, if one is cheaper to scan than ``df``.
    """
    hot_keys = find_hot_keys(df if probe is None else probe, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    hot_df = df.where(hot_keys.is_hot).join(
        broadcast(lookup_df.where(hot_keys.is_hot)), list(keys), how
    )
    return (
        df.where(~hot_keys.is_hot).join(lookup_df, list(keys), how).unionByName(hot_df)
    )


def broadcast_or_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise use ``skew_join``.

    Args:
        size: Upper bound on the size of ``lookup_df`` in bytes. Estimated with a scan if omitted.
    """
    if size is None:
        size = estimate_size_bytes(lookup_df)
    if fits_broadcast(df.sparkSession, size):
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how, probe)
