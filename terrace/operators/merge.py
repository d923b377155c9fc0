"""Merge a batch into a table, and diff two snapshots of a table.

Both start from a join that yields one row per key with ``old`` and ``new`` structs, either of
which is null if its side lacks the key. Each pair is then assigned an ``action``. The resulting
table, its change feed and the merge metrics are all derived from that same join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from terrace.functions.comparison import map_lookup
from terrace.functions.names import listed, quoted
from terrace.operators.dedupe import first_per_key, latest_per_key
from terrace.operators.skew import skew_join
from terrace.spec import (
    DELETE_CODE,
    DELETED_AT,
    INSERT_CODE,
    IS_DELETED,
    OPERATION,
    UPDATE_CODE,
    TableSpec,
)

ACTION = "action"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
IGNORE = "IGNORE"
KEEP = "KEEP"

CHANGE_TYPE = "change_type"
INSERTED = "insert"
DELETED = "delete"
UNCHANGED = "unchanged"
BEFORE_UPDATE = "update_before"
AFTER_UPDATE = "update_after"
POST_IMAGE_TYPES = (UNCHANGED, INSERTED, AFTER_UPDATE)

# Replace the old row unconditionally, because precedence was resolved upstream.
ALWAYS = "true"
NEVER = "false"

# False for an ignored change to a missing key, which has no row before or after the merge.
_HAS_ROW = f"(old IS NOT NULL OR {ACTION} = '{INSERT}')"

# True for change feed rows that represent the state after the change.
_IS_POST_IMAGE = f"({CHANGE_TYPE} IN {POST_IMAGE_TYPES})"


def strictly_later(order_column: str) -> str:
    """Return a SQL predicate for new > old on ``order_column``. Never true if either is null."""
    return f"new.{quoted(order_column)} > old.{quoted(order_column)}"


def ranks_higher(*rank_columns: str) -> str:
    """Return a SQL predicate for new > old on ``rank_columns``, with nulls ranked lowest."""
    return f"struct({listed(rank_columns, 'new.{}')}) > struct({listed(rank_columns, 'old.{}')})"


@dataclass(frozen=True)
class MergeRules:
    """Rules for applying batch rows to the target table.

    Attributes:
        keys: Join key columns. Null keys never match.
        supersedes: The SQL condition under which the batch row ``new`` replaces the row ``old``.
        has_operations: Whether rows carry an I, U or D operation code. If not, each row is
            treated as an upsert.
        guard_deletes: Whether deletes must also satisfy ``supersedes``.
        only_inserts: Whether the merge is rejected unless every batch row is inserted.
        soft_by: For soft-delete tables, the event time column for deletes and restores.
    """

    keys: tuple[str, ...]
    supersedes: str
    has_operations: bool = False
    guard_deletes: bool = False
    only_inserts: bool = False
    soft_by: str | None = None

    @classmethod
    def newer_wins(cls, spec: TableSpec, guard_deletes: bool = False) -> Self:
        return cls(
            spec.keys, strictly_later(spec.order), spec.is_change_feed, guard_deletes
        )


def _pack_join_sides(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    row_struct = f"struct({listed(old.columns)})"
    extra_columns = [name for name in new.columns if name not in old.columns]
    return (
        old.selectExpr(*map(quoted, keys), f"{row_struct} AS old"),
        new.selectExpr(
            *map(quoted, keys), f"{row_struct} AS new", *map(quoted, extra_columns)
        ),
    )


def join_on_unique_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames with unique keys into ``old`` and ``new`` structs.

    Columns are matched by name. Those only in ``new``, such as an operation code, stay top-level.
    """
    old_packed, new_packed = _pack_join_sides(old, new, keys)
    return old_packed.join(new_packed, list(keys), "full")


def join_on_nonunique_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join like ``join_on_unique_keys``, but allow null or duplicate keys in ``old``.

    Each old row yields its own pair. Spark cannot split a hot key in a full outer join, so this
    unions a skew-aware left join with an anti join that finds the unmatched new rows. ``new`` is
    read several times and should be materialized.
    """
    old_packed, new_packed = _pack_join_sides(old, new, keys)
    unmatched = new_packed.join(old.select(*keys).distinct(), list(keys), "left_anti")
    return skew_join(old_packed, new_packed, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def assign_actions(pairs: DataFrame, rules: MergeRules) -> DataFrame:
    """Add the merge ``action`` to each pair. IGNORE marks a batch row that has no effect."""
    inferred_operation = f"if(old IS NULL, '{INSERT_CODE}', '{UPDATE_CODE}')"
    operation = OPERATION if rules.has_operations else inferred_operation
    delete_condition = rules.supersedes if rules.guard_deletes else ALWAYS
    action = f"""CASE
        WHEN new IS NULL THEN '{KEEP}'
        WHEN old IS NULL THEN if({operation} = '{INSERT_CODE}', '{INSERT}', '{IGNORE}')
        WHEN {operation} = '{DELETE_CODE}' AND ({delete_condition}) THEN '{DELETE}'
        WHEN {operation} = '{UPDATE_CODE}' AND ({rules.supersedes}) THEN '{UPDATE}'
        ELSE '{IGNORE}'
    END"""
    merge_plan = pairs.withColumn(ACTION, expr(action))
    return _apply_soft_deletes(merge_plan, rules) if rules.soft_by else merge_plan


def _apply_soft_deletes(merge_plan: DataFrame, rules: MergeRules) -> DataFrame:
    """Convert deletes to updates that flag the row as deleted. Only a later insert restores it."""
    event_time = quoted(rules.soft_by)
    old = col("old")
    action = col(ACTION)
    is_later = f"new.{event_time} > greatest(old.{event_time}, old.{DELETED_AT})"
    should_restore = expr(f"coalesce({is_later}, new.{event_time} IS NOT NULL)")
    if rules.has_operations:
        should_restore &= col(OPERATION) == INSERT_CODE
    tombstone = old.withField(IS_DELETED, lit(True)).withField(
        DELETED_AT, col(f"new.{event_time}")
    )
    soft_action = (
        when(action == KEEP, KEEP)
        .when(old[IS_DELETED], when(should_restore, UPDATE).otherwise(IGNORE))
        .when(action == DELETE, UPDATE)
        .otherwise(action)
    )
    new = when(action == DELETE, tombstone).otherwise(col("new"))
    return merge_plan.withColumns({"new": new, ACTION: soft_action})


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], disregard: Sequence[str] = ()
) -> DataFrame:
    """Join two snapshots and add the ``action`` that turns ``old`` into ``new`` for each key."""
    compared_columns = (quoted(name) for name in old.columns if name not in disregard)
    action = f"""CASE
        WHEN old IS NULL THEN '{INSERT}'
        WHEN new IS NULL THEN '{DELETE}'
        WHEN {" AND ".join(f"old.{name} <=> new.{name}" for name in compared_columns)} THEN '{KEEP}'
        ELSE '{UPDATE}'
    END"""
    return join_on_unique_keys(old, new, keys).withColumn(ACTION, expr(action))


def apply_actions(merge_plan: DataFrame) -> DataFrame:
    """Apply the merge actions and return the resulting table."""
    retained = merge_plan.where(f"{_HAS_ROW} AND {ACTION} != '{DELETE}'")
    row_expr = f"if({ACTION} IN ('{INSERT}', '{UPDATE}'), new, old) AS row"
    return retained.selectExpr(row_expr).select("row.*")


def apply_batch(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Merge ``batch`` into ``target`` and return the result. Both must have one row per key."""
    return apply_actions(
        assign_actions(join_on_unique_keys(target, batch, rules.keys), rules)
    )


def to_row_images(merge_plan: DataFrame) -> DataFrame:
    """Return every row image with its ``change_type``. Updates yield a pre- and a post-image."""
    change_types = f"""CASE {ACTION}
        WHEN '{INSERT}' THEN array('{INSERTED}')
        WHEN '{UPDATE}' THEN array('{BEFORE_UPDATE}', '{AFTER_UPDATE}')
        WHEN '{DELETE}' THEN array('{DELETED}')
        ELSE array('{UNCHANGED}')
    END"""
    row_expr = f"if({CHANGE_TYPE} IN ('{INSERTED}', '{AFTER_UPDATE}'), new, old) AS row"
    return (
        merge_plan.where(_HAS_ROW)
        .selectExpr(f"explode({change_types}) AS {CHANGE_TYPE}", "old", "new")
        .selectExpr(CHANGE_TYPE, row_expr)
        .select(CHANGE_TYPE, "row.*")
    )


def to_change_feed(merge_plan: DataFrame) -> DataFrame:
    """Return the output of ``to_row_images`` for changed rows only."""
    return to_row_images(merge_plan.where(f"{ACTION} NOT IN ('{KEEP}', '{IGNORE}')"))


def _union_feeds_with_step(feeds: Sequence[DataFrame]) -> DataFrame:
    numbered = (feed.withColumn("_step", lit(step)) for step, feed in enumerate(feeds))
    return reduce(DataFrame.unionByName, numbered)


def _get_first_pre_images(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_images = first_per_key(changes, keys, f"_step, {_IS_POST_IMAGE}")
    return first_images.where(f"NOT {_IS_POST_IMAGE}").drop(CHANGE_TYPE, "_step")


def _get_last_post_images(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    last_images = first_per_key(changes, keys, f"_step DESC, {_IS_POST_IMAGE} DESC")
    return last_images.where(_IS_POST_IMAGE).drop(CHANGE_TYPE, "_step")


def compact_change_feeds(feeds: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compact successive feeds by diffing each key's first pre-image and last post-image."""
    changes = _union_feeds_with_step(feeds)
    return to_change_feed(
        diff_snapshots(
            _get_first_pre_images(changes, keys),
            _get_last_post_images(changes, keys),
            keys,
        )
    )


def apply_change_feeds(
    target: DataFrame, feeds: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply successive change feeds and return the unchanged rows and the upserted rows.

    The changed keys are broadcast to avoid shuffling ``target``. The caller must ensure they are
    small enough to broadcast.
    """
    changes = _union_feeds_with_step(feeds)
    changed_keys = changes.where(f"{CHANGE_TYPE} != '{BEFORE_UPDATE}'").select(*keys)
    unchanged = target.join(broadcast(changed_keys), list(keys), "left_anti")
    return unchanged.select(*target.columns), _get_last_post_images(changes, keys)


def to_change_batch(feed: DataFrame) -> DataFrame:
    """Convert a change feed to a batch of I, U and D rows. Deletes carry the old values."""
    op_codes = {INSERTED: INSERT_CODE, AFTER_UPDATE: UPDATE_CODE, DELETED: DELETE_CODE}
    change_type = col(CHANGE_TYPE)
    changes = feed.where(change_type.isin(*op_codes))
    return changes.withColumn(OPERATION, map_lookup(change_type, op_codes)).drop(
        CHANGE_TYPE
    )


def action_counts() -> list[Column]:
    """Return aggregate expressions that count inserted, updated, deleted and ignored rows."""
    metrics = {
        "inserted": INSERT,
        "updated": UPDATE,
        "deleted": DELETE,
        "ignored": IGNORE,
    }
    return [
        expr(f"count(if({ACTION} = '{action}', 1, NULL)) AS {name}")
        for name, action in metrics.items()
    ]


def explain_changes(
    target: DataFrame, batch: DataFrame, spec: TableSpec, guard_deletes: bool = False
) -> DataFrame:
    """Dry-run a net change batch, returning each key's action and the reason if it is ignored."""
    merge_columns = [*spec.keys, spec.order]
    pairs = join_on_unique_keys(
        target.select(*merge_columns),
        batch.select(*merge_columns, OPERATION),
        spec.keys,
    )
    ignore_reason = f"""CASE
        WHEN {ACTION} != '{IGNORE}' THEN NULL
        WHEN old IS NULL THEN 'absent'
        WHEN {OPERATION} = '{INSERT_CODE}' THEN 'already_present'
        ELSE 'not_newer'
    END AS ignore_reason"""
    merge_plan = assign_actions(
        pairs, MergeRules.newer_wins(spec.changes, guard_deletes)
    )
    return merge_plan.select(*spec.keys, OPERATION, ACTION, expr(ignore_reason))


def upsert_by_union(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert in one shuffle by unioning valid target and batch rows and keeping the latest per key.

    Both sides may contain duplicate keys. Ties keep the target row. Unlike with
    ``strictly_later``, a batch row with an event time replaces a row whose event time is null.
    """
    rank_columns = {*spec.ranking(target.columns), *spec.ranking(batch.columns)} - {
        spec.order
    }
    tiebreakers = [
        name
        for name in dict.fromkeys([*spec.ties, *spec.columns])
        if name in rank_columns
    ]

    def select_and_tag(df: DataFrame, is_target: bool) -> DataFrame:
        columns = (
            name for name in df.columns if name in spec.columns or name in tiebreakers
        )
        return df.select(*columns).withColumn("_stored", lit(is_target))

    combined = select_and_tag(target, True).unionByName(
        select_and_tag(batch, False), allowMissingColumns=True
    )
    return latest_per_key(
        combined, spec.keys, [spec.order, "_stored", *tiebreakers]
    ).select(*spec.columns)
