"""Maintenance and inspection jobs for any versioned table."""

from pyspark.sql import SparkSession

from terrace.customers import CUSTOMERS
from terrace.errors import TerraceError
from terrace.functions.literals import create_literal_df
from terrace.plans.outcome import Outcome, finish
from terrace.sources.table_merge import changes_between, get_commit_folders
from terrace.sources.versioned import WRITE, Snapshot, Location, open_table
from terrace.spec import TableSpec


def create_table(
    spark: SparkSession,
    target: Location,
    spec: TableSpec = CUSTOMERS,
    without_key: bool = False,
) -> Outcome:
    """Create an empty table so that its schema is enforced from the first write.

    Args:
        without_key: Allow null and duplicate keys, as required for raw tables.
    """
    table = open_table(spark, target)
    keys = [] if without_key else list(spec.keys)
    empty_snapshot = Snapshot(dict(spec.columns), row_count=0, folders=[], keys=keys)
    return finish(
        "create_table", table.read(table.commit(None, WRITE, empty_snapshot).version)
    )


def show_table(
    spark: SparkSession, target: Location, version: int | None = None
) -> Outcome:
    """Read a table version, the latest by default, sorted by key if the table has one."""
    table = open_table(spark, target)
    commit = table.commit_of(version)
    df = table.read(commit.version)
    keys = commit.contents.keys
    sorted_df = df.orderBy(*keys) if keys else df
    return finish(
        "show_table",
        sorted_df,
        row_count=commit.row_count,
        table_version=commit.version,
    )


def show_history(spark: SparkSession, target: Location) -> Outcome:
    """List a table's commits, newest first."""
    history_df = open_table(spark, target).history()
    return finish("show_history", history_df.orderBy("table_version", ascending=False))


def show_changes(
    spark: SparkSession, target: Location, since: int, until: int
) -> Outcome:
    """List the net row changes between two versions."""
    return finish(
        "show_changes", changes_between(open_table(spark, target), since, until)
    )


def restore_version(spark: SparkSession, target: Location, version: int) -> Outcome:
    """Roll a table back to an earlier version, preserving its commit history."""
    table = open_table(spark, target)
    commit = table.restore(version)
    df = table.read(commit.version)
    return finish(
        "restore_version", df, row_count=commit.row_count, table_version=commit.version
    )


def compact_table(spark: SparkSession, target: Location) -> Outcome:
    """Compact a table's appends and patches into a single folder without changing its rows."""
    table = open_table(spark, target)
    base_commit = table.commit_of()
    change_counts = {"inserted": 0, "updated": 0, "deleted": 0}
    with table.read_in_place(base_commit.contents) as df:
        commit = table.write(
            df, keys=base_commit.contents.keys, base=base_commit, details=change_counts
        )
    folder_count = len(base_commit.contents.folders) + len(base_commit.contents.patches)
    return finish(
        "compact_table", table.read(commit.version), folders_before=folder_count
    )


def show_expired(
    spark: SparkSession, target: Location, keep_versions: int = 30
) -> Outcome:
    """List the data folders referenced only by versions older than the latest ``keep_versions``.

    The library never deletes table data. Pass this list to the storage system's retention tools.
    """
    if keep_versions < 1:
        raise TerraceError("the newest version must be kept")
    table = open_table(spark, target)
    commit_folders = [get_commit_folders(commit) for commit in table.commits()]
    expired_folders = (
        set()
        .union(*commit_folders[:-keep_versions])
        .difference(*commit_folders[-keep_versions:])
    )
    paths = [{"path": table.path_of(folder)} for folder in sorted(expired_folders)]
    expired_df = create_literal_df(spark, paths, {"path": "string"})
    return finish("show_expired", expired_df, folders=len(paths))
