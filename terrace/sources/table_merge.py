"""Merge batches into a versioned table and read the resulting change feed.

Merging a small batch into a large table only scans the table: the batch keys are broadcast, the
matching rows are merged, and only changed rows are written, as a patch (merge-on-read). Any other
batch uses one full outer join that rewrites the table and compacts its patches. Large tables are
bucketed by key from their first version, so this join only shuffles the batch.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, lit

from terrace import settings
from terrace.errors import DuplicateKeyError, IncompatibleTableError
from terrace.functions.comparison import map_lookup
from terrace.operators import merge
from terrace.operators.batches import Batch, build_unique_batch
from terrace.operators.merge import CHANGE_TYPE, MergeRules
from terrace.operators.skew import (
    broadcast_size,
    fits_broadcast,
    broadcast_or_skew_join,
)
from terrace.sources.buckets import choose_bucket_count, repartition_by_bucket
from terrace.sources.filesystem import HadoopDirectory, ScratchDirectory
from terrace.sources.schemas import conform_to_schema, require_exact_schema
from terrace.sources.versioned import (
    MERGE,
    Commit,
    Snapshot,
    CommitMetadata,
    VersionedTable,
)
from terrace.spec import OPERATION

_MAX_PATCHES = 16
_MAX_SMALL_BATCH_RATIO = 0.1

# Key in a merge commit's details for the folder that holds its changed rows.
CHANGE_IMAGES_FOLDER = "images_folder"


def merge_into(
    table: VersionedTable,
    batch: Batch,
    rules: MergeRules,
    *,
    keep_changes: bool = False,
    assign: Mapping[str, Column] | None = None,
    approve: Callable[[DataFrame], object] | None = None,
    details: CommitMetadata | None = None,
    marks: CommitMetadata | None = None,
) -> Commit:
    """Merge a batch in a single commit, recording batch and action counts in the commit details.

    A table that was not written with the merge keys as its unique key may contain null or
    duplicate keys. In that case, each target row is evaluated independently.

    Args:
        keep_changes: Store changed rows separately, with their pre-images, so that
            ``changes_between`` can read them without diffing snapshots.
        assign: Columns to add or overwrite on every target row before the merge.
        approve: Validation callback for the new version's rows, after they are written. If it
            raises, nothing is committed.
    """
    base = table.commit_of()
    old = base.contents
    assign = dict(assign or {})
    patch_bytes = None
    columns = (
        dict(table.read_contents(old).withColumns(assign).dtypes)
        if assign
        else old.columns
    )
    operation_schema = {OPERATION: "string"} if rules.has_operations else {}
    require_exact_schema(batch.columns, {**columns, **operation_schema})

    if old.keys != list(rules.keys):
        layout = replace(old, keys=[], buckets=0)
        join_context = _join_unvalidated_target(
            table.read_contents(old).withColumns(assign), batch, rules.keys
        )
    elif (
        not assign
        and (patch_bytes := _estimate_broadcast_bytes(old, batch.delivered)) is not None
    ):
        layout = replace(old, patch_bytes=patch_bytes)
        join_context = _join_batch_keys(table.read_contents(old), batch, old.keys)
    else:
        layout = replace(
            old, buckets=choose_bucket_count(table.spark, old.row_count, old.buckets)
        )
        join_context = _join_all_keys(table, old, assign, batch, layout.buckets)

    observation = Observation()
    with join_context as joined_df:
        actions_df = merge.assign_actions(joined_df, rules).observe(
            observation, *merge.action_counts()
        )
        if patch_bytes is None:
            snapshot, images_folder = _rewrite_table(
                table, layout, actions_df, keep_changes
            )
        else:
            images_folder = table.write_folder(merge.to_change_feed(actions_df))
            snapshot = replace(layout, patches=[*old.patches, images_folder])

    merge_details = {
        **batch.counts(),
        **observation.get,
        **({CHANGE_IMAGES_FOLDER: images_folder} if images_folder else {}),
    }
    if rules.only_inserts and (
        rejected_count := merge_details["incoming_rows"] - merge_details["inserted"]
    ):
        raise DuplicateKeyError(
            f"{rejected_count} rows have no key, or one that {table.location} holds"
        )
    row_count = old.row_count + merge_details["inserted"] - merge_details["deleted"]
    snapshot = replace(snapshot, columns=columns, row_count=row_count)
    if approve:
        approve(table.read_contents(snapshot))
    return table.commit(base, MERGE, snapshot, merge_details | (details or {}), marks)


def _estimate_broadcast_bytes(snapshot: Snapshot, source_df: DataFrame) -> int | None:
    """Estimate the broadcast size of the distinct source keys plus the existing patch keys.

    Return None unless the table is large and below the patch limit, the source has relatively
    few keys, and the size is within the broadcast threshold.
    """
    spark = source_df.sparkSession
    is_large_table = snapshot.row_count >= settings.MIN_PATCHED_ROWS.of(spark)
    if not is_large_table or len(snapshot.patches) >= _MAX_PATCHES:
        return None
    keys_df = source_df.select(*snapshot.keys).distinct()
    key_count, size_bytes = keys_df.agg(count("*"), broadcast_size(keys_df)).first()
    size_bytes += snapshot.patch_bytes
    is_small_batch = (
        key_count <= _MAX_SMALL_BATCH_RATIO * snapshot.row_count
        and fits_broadcast(spark, size_bytes)
    )
    return size_bytes if is_small_batch else None


@contextmanager
def _join_unvalidated_target(
    target: DataFrame, batch: Batch, keys: Sequence[str]
) -> Iterator[DataFrame]:
    with ScratchDirectory(target.sparkSession) as scratch:
        yield merge.join_on_nonunique_keys(target, scratch.store(batch.rows()), keys)


@contextmanager
def _join_batch_keys(
    target: DataFrame, batch: Batch, keys: list[str]
) -> Iterator[DataFrame]:
    """Join the batch to only the target rows that match its keys.

    ``_estimate_broadcast_bytes`` has already checked that the keys are small enough to broadcast.
    """
    with ScratchDirectory(target.sparkSession) as scratch:
        source_df = scratch.store(batch.rows())
        matched_df = target.join(broadcast(source_df.select(*keys)), keys, "left_semi")
        yield merge.join_on_unique_keys(
            matched_df.select(*target.columns), source_df, keys
        )


@contextmanager
def _join_all_keys(
    table: VersionedTable,
    old: Snapshot,
    assign: dict[str, Column],
    batch: Batch,
    buckets: int,
) -> Iterator[DataFrame]:
    """Join the batch to the entire target, with one partition per bucket if ``buckets`` is set."""
    with table.read_in_place(old) as target:
        if assign:
            target = target.withColumns(assign)
        if buckets != old.buckets:
            target = repartition_by_bucket(target, old.keys, buckets)
        source_df = repartition_by_bucket(batch.per_key, old.keys, buckets)
        yield batch.tally(merge.join_on_unique_keys(target, source_df, old.keys))


def _rewrite_table(
    table: VersionedTable, layout: Snapshot, actions_df: DataFrame, keep_changes: bool
) -> tuple[Snapshot, str | None]:
    # With keep_changes, one write partitioned by change type stores both the snapshot and its changes.
    output_df = (
        merge.to_row_images(actions_df)
        if keep_changes
        else merge.apply_actions(actions_df)
    )
    partition_by = CHANGE_TYPE if keep_changes else None
    folder = table.write_folder(output_df, partition_by, layout.keys, layout.buckets)
    compacted = replace(layout, patches=[], patch_bytes=0, partition_by=None)
    if not keep_changes:
        return replace(compacted, folders=[folder]), None
    output_dir = HadoopDirectory(table.spark, table.path_of(folder))
    partitions = filter(
        output_dir.has,
        (f"{CHANGE_TYPE}={change_type}" for change_type in merge.POST_IMAGE_TYPES),
    )
    return (
        replace(
            compacted, folders=[f"{folder}/{partition}" for partition in partitions]
        ),
        folder,
    )


def append_rows(table: VersionedTable, df: DataFrame) -> Commit:
    """Append rows. A keyed table keeps its unique key and rejects null, duplicate or existing keys."""
    keys = tuple(table.commit_of().contents.keys)
    if not keys:
        return table.append(df)
    rules = MergeRules(keys, merge.NEVER, only_inserts=True)
    return merge_into(table, build_unique_batch(df, keys), rules)


def replace_entity_rows(
    table: VersionedTable,
    affected_keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *,
    keep_changes: bool = False,
    assign: Mapping[str, Column] | None = None,
    details: CommitMetadata | None = None,
    marks: CommitMetadata | None = None,
) -> Commit:
    """Replace the rows of the given entities, merging only the differences. See ``merge_into``.

    Args:
        affected_keys_df: The entities to replace, identified by some or all of the table's key
            columns. May contain duplicates.
        transform: Takes the entities' existing rows and returns their replacement rows.
    """
    old = table.commit_of().contents
    join_keys = affected_keys_df.columns
    if not set(join_keys) <= set(old.keys):
        raise IncompatibleTableError(
            f"{table.location} is not kept by {', '.join(join_keys)}; reload it first"
        )
    with ScratchDirectory(table.spark) as scratch:
        keys_df, size_bytes = scratch.store_sized(affected_keys_df.distinct())
        with table.read_in_place(old) as target:
            if join_keys == old.keys and not fits_broadcast(table.spark, size_bytes):
                matched_df = target.join(
                    repartition_by_bucket(keys_df, join_keys, old.buckets),
                    join_keys,
                    "left_semi",
                )
            else:
                matched_df = broadcast_or_skew_join(
                    target, keys_df, join_keys, "left_semi", size=size_bytes
                )
            existing_df = scratch.store(matched_df).withColumns(dict(assign or {}))
        changes_df = merge.to_change_feed(
            merge.diff_snapshots(existing_df, transform(existing_df), old.keys)
        )
        return merge_into(
            table,
            build_unique_batch(
                scratch.store(merge.to_change_batch(changes_df)), old.keys
            ),
            MergeRules(tuple(old.keys), merge.ALWAYS, has_operations=True),
            keep_changes=keep_changes,
            assign=assign,
            details=details,
            marks=marks,
        )


def reload_table(table: VersionedTable, df: DataFrame, keys: Sequence[str]) -> Commit:
    """Overwrite the table with ``df``, which must be unique on ``keys``, and record change counts."""
    base = table.latest()
    if base is None or not base.row_count or base.contents.keys != list(keys):
        return table.write(df, keys=keys)
    observation, old = Observation(), base.contents
    source_df = repartition_by_bucket(
        conform_to_schema(df, old.columns), keys, old.buckets
    )
    with table.read_in_place(old) as target:
        diff_df = merge.diff_snapshots(target, source_df, keys).observe(
            observation, *merge.action_counts()
        )
        staged = table.stage(
            merge.apply_actions(diff_df), keys=keys, base=base, buckets=old.buckets
        )
    return table.publish(staged, details=observation.get)


def get_commit_folders(commit: Commit) -> set[str]:
    """Return the top-level data folders that hold a commit's snapshot or change images."""
    paths = [
        *commit.contents.folders,
        *commit.contents.patches,
        commit.details.get(CHANGE_IMAGES_FOLDER),
    ]
    return {path.partition("/")[0] for path in paths if path}


def _read_change_images(table: VersionedTable, commit: Commit) -> DataFrame:
    columns = {**commit.contents.columns, CHANGE_TYPE: "string"}
    images_df = table.read_folders([commit.details[CHANGE_IMAGES_FOLDER]], columns)
    return images_df.select(CHANGE_TYPE, *commit.contents.columns)


def changes_between(table: VersionedTable, since: int, until: int) -> DataFrame:
    """Return the net row changes between two versions, with a ``change_type`` column.

    If every commit in the range is a merge that stored its change feed, only those feeds are read.
    Otherwise the two snapshots are diffed using the later version's schema.
    """
    commits = [table.commit_of(version) for version in range(since + 1, until + 1)]
    all_have_feeds = commits and all(
        CHANGE_IMAGES_FOLDER in commit.details for commit in commits
    )
    is_change = col(CHANGE_TYPE) != merge.UNCHANGED
    feeds = [
        _read_change_images(table, commit).where(is_change)
        for commit in commits
        if all_have_feeds
    ]
    if len(feeds) == 1:
        return feeds[0]
    keys = table.commit_of(until).contents.keys
    if not keys or keys != table.commit_of(since).contents.keys:
        raise IncompatibleTableError(
            f"versions {since} and {until} of {table.location} share no unique key"
        )
    if feeds:
        return merge.compact_change_feeds(feeds, keys)
    old_df = table.read(since)
    new_df = table.read(until)
    added_columns = {
        name: lit(None).cast(sql_type)
        for name, sql_type in new_df.dtypes
        if name not in old_df.columns
    }
    return merge.to_change_feed(
        merge.diff_snapshots(
            old_df.withColumns(added_columns).select(*new_df.columns), new_df, keys
        )
    )


def read_with_actions(table: VersionedTable, commit: Commit) -> DataFrame:
    """Read the table after a merge, with each row's ``action``. Requires stored change images."""
    images_df = _read_change_images(table, commit)
    if commit.contents.patches:
        # These images are a patch, so their keys are known to fit the broadcast threshold.
        unchanged_df, _ = merge.apply_change_feeds(
            table.read(commit.base_version), [images_df], commit.contents.keys
        )
        images_df = images_df.unionByName(
            unchanged_df.withColumn(CHANGE_TYPE, lit(merge.UNCHANGED))
        )
    action_by_change_type = {
        merge.INSERTED: merge.INSERT,
        merge.AFTER_UPDATE: merge.UPDATE,
        merge.UNCHANGED: merge.KEEP,
    }
    action = map_lookup(col(CHANGE_TYPE), action_by_change_type).alias(merge.ACTION)
    return images_df.where(col(CHANGE_TYPE).isin(*action_by_change_type)).select(
        *commit.contents.columns, action
    )
