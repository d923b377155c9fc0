"""Input batches deduplicated by key, with row counts collected during the write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, isnotnull

from terrace.errors import DuplicateKeyError
from terrace.functions.comparison import all_of
from terrace.functions.names import listed, quoted
from terrace.operators.cleanse import is_valid, standardise
from terrace.spec import TableSpec

_COUNT_COLUMNS = ("_delivered_rows", "_valid_rows")


class Batch:
    """A single-use batch that is ready to be loaded or merged.

    Row counts are shuffled with the rows and observed afterwards, in the write stage. This avoids
    an extra scan and prevents double counting when a map task is recomputed.

    Attributes:
        delivered: The raw input rows.
        per_key: The selected row and source row counts for each key, plus one null-key row for
            all invalid rows. Partitioned by key, so a merge does not need to reshuffle it.
    """

    def __init__(
        self, delivered: DataFrame, per_key: DataFrame, must_be_unique: bool = False
    ):
        self.delivered = delivered
        self.per_key = per_key
        self._must_be_unique = must_be_unique
        self._totals = Observation()

    @property
    def columns(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.per_key.dtypes
            if name not in _COUNT_COLUMNS
        }

    def with_columns(self, columns: dict[str, Column]) -> "Batch":
        """Return a copy of the batch with columns added to the deduplicated rows."""
        return Batch(
            self.delivered, self.per_key.withColumns(columns), self._must_be_unique
        )

    def rows(self) -> DataFrame:
        """Return the deduplicated rows, one per key."""
        return self.tally(self.per_key)

    def tally(self, df: DataFrame) -> DataFrame:
        """Observe row counts on ``per_key``, or a full join of it, and return only data rows."""
        metrics = (
            "coalesce(sum(_delivered_rows), 0) AS incoming_rows",
            "coalesce(sum(_valid_rows), 0) AS valid_rows",
            "count(nullif(_valid_rows, 0)) AS net_rows",
        )
        observed_df = df.observe(self._totals, *map(expr, metrics))
        return observed_df.where("_valid_rows IS DISTINCT FROM 0").drop(*_COUNT_COLUMNS)

    def counts(self) -> dict[str, int]:
        """Return ``incoming_rows``, ``valid_rows`` and ``net_rows`` after the observed write."""
        counts = self._totals.get
        duplicate_count = counts["valid_rows"] - counts["net_rows"]
        if self._must_be_unique and duplicate_count:
            raise DuplicateKeyError(
                f"the batch has {duplicate_count} more rows than keys"
            )
        return counts


def _aggregate_latest_per_key(
    flagged_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Aggregate rows into the ``Batch.per_key`` format, using their ``_valid`` flag."""
    value_columns = listed(name for name in columns if name not in keys)
    group_exprs = (
        expr(f"if(_valid, {quoted(key)}, NULL) AS {quoted(key)}") for key in keys
    )
    per_key_df = flagged_df.groupBy(*group_exprs).agg(
        expr(
            f"max_by(struct({value_columns}), struct({listed(order_columns)})) AS _row"
        ),
        expr("count(*) AS _delivered_rows"),
        expr("count_if(_valid) AS _valid_rows"),
    )
    select_exprs = (
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns
    )
    return per_key_df.selectExpr(*select_exprs, *_COUNT_COLUMNS)


def build_deduplicated_batch(
    delivered: DataFrame, spec: TableSpec, must_be_unique: bool = False
) -> Batch:
    """Build a batch with the same rows as ``clean``, for jobs that also report input counts.

    Args:
        must_be_unique: Make a merge reject the batch if its valid rows have duplicate keys.
    """
    order_columns = spec.ranking(delivered.columns)
    dedupe_columns = {*spec.keys, *order_columns}
    candidates_df = standardise(
        delivered.withColumn("_valid", is_valid(spec)), spec, only=dedupe_columns
    )
    latest_df = _aggregate_latest_per_key(
        candidates_df, spec.keys, list(spec.columns), order_columns
    )
    per_key_df = standardise(latest_df, spec, only=spec.columns.keys() - dedupe_columns)
    return Batch(delivered, per_key_df, must_be_unique)


def build_unique_batch(df: DataFrame, keys: Sequence[str]) -> Batch:
    """Build a batch from merge-ready rows. A merge rejects it if it has duplicate keys."""
    flagged_df = df.withColumn("_valid", all_of(map(isnotnull, keys)))
    per_key_df = _aggregate_latest_per_key(flagged_df, keys, df.columns, keys)
    return Batch(df, per_key_df, must_be_unique=True)
