"""Retries of Spark tasks that fail partway through, as happens after executor loss."""

import pytest
from pyspark import TaskContext

from terrace.customers import CUSTOMERS
from terrace.operators.batches import build_deduplicated_batch
from terrace.operators.merge import MergeRules, strictly_later
from terrace.sources.table_merge import merge_into
from terrace.sources.versioned import VersionedTable
from tests.building import configured, customer, customers, feed


@pytest.fixture
def failures(spark, tmp_path):
    """Register the ``survives`` UDF and yield a function that counts its failures.

    The UDF fails each task's first attempt on the 150th row.
    """
    failure_dir = tmp_path / "failures"
    seen_values = []
    failure_dir.mkdir()

    def fail_first_attempt(value):
        task_context = TaskContext.get()
        seen_values.append(value)
        if task_context.attemptNumber() == 0 and len(seen_values) == 150:
            (
                failure_dir / f"{task_context.stageId()}-{task_context.partitionId()}"
            ).touch()
            raise OSError("made up for the test")
        return True

    with configured(spark, {"spark.sql.execution.python.udf.maxRecordsPerBatch": "10"}):
        spark.udf.register("survives", fail_first_attempt, "boolean")
        yield lambda: len(list(failure_dir.iterdir()))


def test_retried_write_stores_and_counts_each_row_once(spark, at, failures):
    table = VersionedTable(spark, at.bronze)
    commit = table.write(spark.range(600, numPartitions=2).where("survives(id)"))
    assert failures() == 2
    assert commit.row_count == 600
    assert sorted(row.id for row in table.read().collect()) == list(range(600))


def test_retried_merge_counts_each_row_once_whichever_stage_fails(spark, at, failures):
    table = VersionedTable(spark, at.silver)
    table.write(customers(spark, *map(customer, range(300))), keys=CUSTOMERS.keys)
    source_df = feed(
        spark, *(customer(key, 1) for key in [None, 100, *range(100, 350)])
    )
    batch = build_deduplicated_batch(source_df.where("survives(record_id)"), CUSTOMERS)
    rules = MergeRules(
        CUSTOMERS.keys, f"survives(new.email) AND {strictly_later('updated_at')}"
    )
    commit = merge_into(table, batch, rules)
    assert failures() == 2
    assert commit.details == {
        "incoming_rows": 252,
        "valid_rows": 251,
        "net_rows": 250,
        "inserted": 50,
        "updated": 200,
        "deleted": 0,
        "ignored": 0,
    }
    assert commit.row_count == table.read().count() == 350
