"""Tests for versioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from terrace.errors import (
    CommitConflictError,
    SchemaMismatch,
    TerraceError,
    VersionNotFoundError,
)
from terrace.plans import tables
from terrace.sources.filesystem import ScratchDirectory, get_shared_temp_location
from terrace.sources.inputs import BatchInputs
from terrace.sources.versioned import VersionedTable
from tests.building import make_df
from tests.comparing import to_multiset


@pytest.fixture
def table(spark, at):
    return VersionedTable(spark, at.path("numbers"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_earlier_versions_stay_readable_after_self_overwrite(spark, table):
    table.write(spark.range(2))
    table.write(table.read().select((col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert [ids(table.read(version)) for version in range(3)] == [
        [0, 1],
        [10, 11],
        [0, 10, 11],
    ]
    assert ids(table.read_appended(table.commit_of())) == [0]
    assert set(to_multiset(table.history().drop("committed_at", "details"))) == {
        (0, "WRITE", None, 2, 2, 0, 0, False),
        (1, "WRITE", 0, 2, None, None, None, False),
        (2, "APPEND", 1, 3, 1, 0, 0, True),
    }


def test_reading_missing_version_raises(spark, table):
    with pytest.raises(VersionNotFoundError):
        table.read()
    table.write(spark.range(1))
    for version in (-1, 1):
        with pytest.raises(VersionNotFoundError):
            table.read(version)


def test_finds_latest_version_for_any_history_length(spark, table):
    table.write(spark.range(1))
    for version in range(1, 20):
        assert table.restore(0).version == version == table.latest().version


def test_failed_write_creates_no_version(spark, table):
    table.write(spark.range(2))
    failing_col = when(col("id") < 90, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        table.write(spark.range(100).select(failing_col.alias("id")))
    assert (table.commit_of().version, ids(table.read())) == (0, [0, 1])


def test_staged_write_is_invisible_and_conflicts_with_concurrent_commit(spark, table):
    table.write(spark.range(1))
    staged_write = table.stage(spark.range(5))
    assert ids(table.read()) == [0]
    table.write(spark.range(2))
    with pytest.raises(CommitConflictError):
        table.publish(staged_write)
    assert ids(table.read()) == [0, 1]


def test_schema_is_enforced_by_column_name(spark, table):
    table.write(make_df(spark, [(1, "a")], id="bigint", name="string"))
    table.append(make_df(spark, [("b", 2)], name="string", id="bigint"))
    assert set(to_multiset(table.read())) == {(1, "a"), (2, "b")}
    drifted_df = make_df(spark, [("3", "x")], id="string", tier="string")
    with pytest.raises(SchemaMismatch) as exc_info:
        table.write(drifted_df)
    assert (
        str(exc_info.value)
        == "name is missing; id is string, not bigint; tier is unexpected"
    )
    table.write(drifted_df, replace_schema=True)
    assert (table.read().columns, table.read(0).columns) == (
        ["id", "tier"],
        ["id", "name"],
    )


def test_marks_are_inherited_and_reverted_on_restore(spark, table):
    table.write(spark.range(1), marks={"day": 1})
    table.write(spark.range(2), marks={"day": 2, "other": 7})
    table.append(spark.range(1))
    assert (table.mark("day"), table.mark("other")) == (2, 7)
    assert ids(tables.restore_version(spark, table, 0).rows) == [0]
    assert (table.mark("day"), table.mark("other")) == (1, None)
    assert table.find({"restored_version": 0}).version == 3


def test_compaction_preserves_rows_and_marks(spark, table):
    for size in (1, 2, 3):
        table.append(spark.range(size), marks={"size": size})
    assert ids(tables.compact_table(spark, table).rows) == [0, 0, 0, 1, 1, 2]
    assert (len(table.commit_of().contents.folders), table.mark("size")) == (1, 3)


def test_directories_expire_only_when_unreferenced_by_retained_versions(spark, table):
    table.write(spark.range(1))
    superseded_commit = table.write(spark.range(2))
    table.restore(0)
    table.append(spark.range(1))
    expired_paths = [
        row.path for row in tables.show_expired(spark, table, 1).rows.collect()
    ]
    assert expired_paths == [table.path_of(superseded_commit.contents.folders[0])]
    assert ids(table.read(superseded_commit.version)) == [0, 1]
    assert tables.show_expired(spark, table, 3).counts == {"folders": 0}


def test_creating_existing_table_raises(spark, table):
    assert tables.create_table(spark, table).rows.count() == 0
    with pytest.raises(CommitConflictError):
        tables.create_table(spark, table)


def test_inferred_types_are_widened_on_read(spark, at):
    make_df(spark, [(1,)], id="int").write.parquet(at.bronze)
    assert BatchInputs(spark).rows(at.bronze, {"id": "bigint"}).dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(SchemaMismatch):
        BatchInputs(spark).rows(at.bronze, {"id": "date"})


def test_scratch_directory_uses_shared_temp_location_and_removes_only_itself(spark):
    with ScratchDirectory(spark) as other_scratch:
        with ScratchDirectory(spark) as scratch:
            assert scratch.store_counted(spark.range(3))[1] == 3
            assert scratch.location.startswith(get_shared_temp_location(spark))
        assert not Path(urlparse(scratch.location).path).exists()
        assert Path(urlparse(other_scratch.location).path).exists()


def test_cluster_requires_configured_shared_temp_location():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TerraceError, match="spark.checkpoint.dir"):
        get_shared_temp_location(SimpleNamespace(conf={}, sparkContext=spark_context))
