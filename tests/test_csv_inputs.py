"""Test that jobs with CSV inputs report unparseable values and clean up scratch copies.

The unparseable values are synthetic.
"""

from pathlib import Path
from types import SimpleNamespace

import pytest

from terrace.customers import CUSTOMERS
from terrace.errors import SchemaMismatch
from terrace.plans import (
    audit,
    backfill,
    backlog,
    bronze,
    feeds,
    gold,
    marts,
    merges,
    silver,
)
from terrace.plans.daily_run import run_daily_changes
from terrace.plans.end_to_end import load_all_feeds
from terrace.plans.erasure import erase_customers
from tests.building import RUN_TIME, change, configured, customer, feed, write_csv

UNPARSEABLE_VALUES = {"updated_at": "2026-09-01T05:00:00"}

# Maps each job to its argument names and the number of input files counted in its parse failures.
JOBS = {
    silver.quarantine_dropped: ("extract output", 1),
    merges.quarantine_changes: ("changes output", 1),
    merges.derive_changes: ("extract extract output", 2),
    audit.audit_declared: ("table changes output time", 1),
    feeds.publish_history: ("extract changes output", 2),
    feeds.recover_rejected: ("table changes output", 1),
    feeds.summarise_days: ("daily_changes output", 1),
    backlog.merge_daily_upserts: ("table daily_upserts", 1),
    backlog.load_above_watermark: ("table daily_upserts", 1),
    backlog.catch_up_changes: ("table daily_changes output time", 1),
    backfill.store_deliveries: ("daily_changes output", 1),
    marts.publish_star_schema: ("extract output places calendar", 1),
    run_daily_changes: ("daily_changes warehouse time", 1),
    load_all_feeds: ("extract extract extract changes output time", 4),
}


@pytest.fixture
def shared(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            yield tmp_path / "shared"


@pytest.fixture
def given(spark, at, tmp_path):
    def write_input_csv(filename, *extra_columns):
        rows = change("U", 1, 1), change("U", 2, **UNPARSEABLE_VALUES)
        return write_csv(
            tmp_path / filename, *rows, columns=[*CUSTOMERS.columns, *extra_columns]
        )

    silver.reload_from_extract(
        spark, feed(spark, customer(1), customer(2)), at.versioned_silver
    )
    return SimpleNamespace(
        extract=write_input_csv("extract.csv"),
        changes=write_input_csv("changes.csv", "operation"),
        daily_upserts=write_input_csv("daily_upserts.csv", "batch_date"),
        daily_changes=write_input_csv("daily_changes.csv", "operation", "batch_date"),
        table=at.versioned_silver,
        warehouse=at.root,
        time=RUN_TIME,
        **{name: at.path(name) for name in ("output", "places", "calendar")},
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_counts_unparseable_values_and_cleans_up_scratch_files(
    spark, given, shared, job
):
    arg_names, file_count = JOBS[job]
    result = job(spark, *(getattr(given, name) for name in arg_names.split()))
    parse_failures = {
        name: count for name, count in result.counts.items() if name.startswith("lost")
    }
    assert (
        parse_failures["lost_updated_at"] == sum(parse_failures.values()) == file_count
    )
    assert list(shared.iterdir()) == []
    result.rows.collect()


def test_profile_retains_only_result_files(spark, given, shared):
    profile_df = bronze.profile_source(spark, given.extract).rows
    remaining_files = {path.name for path in shared.rglob("*.parquet")}
    assert remaining_files == {Path(file).name for file in profile_df.inputFiles()}
    assert profile_df.count() == len(CUSTOMERS.columns)


def test_export_leaves_no_scratch_files(spark, given, shared):
    assert gold.export_gold(spark, given.table, given.output).rows.count() == 2
    assert list(shared.glob("*")) == []


def test_erasure_fails_on_unparseable_subject_id(spark, at, given, tmp_path):
    subjects_path = tmp_path / "subjects.csv"
    subjects_path.write_text("customer_id\n1\n2x\n")
    tables = [given.table]
    with pytest.raises(SchemaMismatch, match="1 of the subjects"):
        erase_customers(
            spark,
            str(subjects_path),
            tables,
            tables,
            given.output,
            at.audit_log,
            RUN_TIME,
        )
    assert not Path(given.output).exists()
