"""Process daily change batches through Bronze, Silver, the quality gate, Gold and the audit log.

Customers that fail a check stay in Silver but are withheld from Gold until a change fixes them.
Each table checkpoints its last processed batch date, so a rerun resumes from the first unfinished
task. Except for the quality gate, each task reads only that day's changes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS
from terrace.errors import CheckFailedError
from terrace.functions.comparison import FAILED, PASSED, SUCCESS
from terrace.functions.literals import create_literal_df
from terrace.operators import merge, quality
from terrace.operators.batches import build_unique_batch
from terrace.operators.cleanse import rejected_rows
from terrace.operators.feed_health import get_delivery_dates
from terrace.operators.gold import to_gold
from terrace.operators.reconcile import reconcile_counts
from terrace.plans import audit
from terrace.plans.gold import AS_OF, publish_gold_gated
from terrace.plans.merges import merge_delivery
from terrace.plans.outcome import Outcome, finish
from terrace.plans.quality import check_quality
from terrace.plans.warehouse import Warehouse
from terrace.sources.inputs import Source, day_by_day, open_batch
from terrace.sources.table_merge import changes_between, merge_into
from terrace.sources.versioned import VersionedTable
from terrace.spec import BATCH_DATE, OPERATION

_JOB_NAME = "daily_gold_run"
_LAST_BATCH_DATE_KEY = f"{_JOB_NAME}.{BATCH_DATE}"

# A customer's state before and after a batch, for each type of transition.
_TRANSITIONS = {
    "gold_inserted": (None, "gold"),
    "gold_released": ("held", "gold"),
    "gold_updated": ("gold", "gold"),
    "gold_deleted": ("gold", None),
    "gold_withdrawn": ("gold", "held"),
}
_REPORT_COLUMNS = {
    BATCH_DATE: "date",
    **dict.fromkeys(("silver_rows", "held_rows", "gold_rows", *_TRANSITIONS), "bigint"),
    "run_status": "string",
}


def _count_transitions(changes_df: DataFrame, is_held: Column) -> dict[str, int]:
    state = when(is_held, "held").otherwise("gold")
    is_post_image = col(merge.CHANGE_TYPE).isin(*merge.POST_IMAGE_TYPES)
    states_df = changes_df.groupBy(*CUSTOMERS.keys).agg(
        F.max(when(~is_post_image, state)).alias("was"),
        F.max(when(is_post_image, state)).alias("now"),
    )
    count_exprs = (
        count_if(
            states_df.was.eqNullSafe(before) & states_df.now.eqNullSafe(after)
        ).alias(name)
        for name, (before, after) in _TRANSITIONS.items()
    )
    return states_df.agg(*count_exprs).first().asDict()


@dataclass(frozen=True)
class _DailyTasks:
    """Pipeline tasks for one daily batch."""

    spark: SparkSession
    at: Warehouse
    day: date
    run_time: datetime

    @property
    def _done(self) -> dict[str, str]:
        return {_LAST_BATCH_DATE_KEY: str(self.day)}

    def _table(self, location: str) -> VersionedTable:
        return VersionedTable(self.spark, location, tags=self._done)

    def _is_due(self, table: VersionedTable) -> bool:
        return (table.mark(_LAST_BATCH_DATE_KEY) or "") < str(self.day)

    def load(self, batch_df: DataFrame) -> None:
        """Land the raw batch, quarantine invalid changes and merge the rest into Silver."""
        spec = CUSTOMERS.changes
        invalid_df = rejected_rows(batch_df, spec)
        for location, df in (
            (self.at.landed_changes, batch_df),
            (self.at.quarantine, invalid_df),
        ):
            if self._is_due(table := self._table(location)):
                table.append(df, marks=self._done)
        if self._is_due(silver := self._table(self.at.versioned_silver)):
            merge_delivery(silver, batch_df, spec, keep_changes=True, marks=self._done)

    def _carry(
        self,
        table: VersionedTable,
        change_feed_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Sync a table with a subset of Silver by applying that subset's change feed."""
        if self._is_due(table):
            changes_df = merge.to_change_batch(
                merge.compact_change_feeds([change_feed_df], CUSTOMERS.keys)
            )
            batch = build_unique_batch(transform(changes_df), CUSTOMERS.keys)
            rules = merge.MergeRules(CUSTOMERS.keys, merge.ALWAYS, has_operations=True)
            merge_into(table, batch, rules, approve=validate, marks=self._done)

    def _gate(self, candidate_df: DataFrame) -> None:
        report_table = self._table(self.at.quality_reports)
        last_commit = report_table.commit_of()
        is_current_batch = self._done.items() <= last_commit.details.items()
        if not (
            is_current_batch
            and report_table.read_appended(last_commit).first().dq_status == PASSED
        ):
            check_quality(self.spark, candidate_df, report_table).enforce()

    def publish(self) -> bool:
        """Propagate Silver's changes downstream, audit the batch and return whether it passed."""
        warehouse = self.at
        silver, held, gold = map(
            self._table, (warehouse.versioned_silver, warehouse.held, warehouse.gold)
        )
        merge_commit = silver.find(self._done)
        as_of = date.fromisoformat(gold.mark(AS_OF))
        changes_df = changes_between(
            silver, merge_commit.base_version, merge_commit.version
        )
        is_held = quality.violates_any_rule(CUSTOMER_CHECKS)
        invalid_df = changes_df.where(is_held)
        valid_df = changes_df.where(~is_held)
        self._carry(
            held, invalid_df, lambda df: quality.get_failing_rows(df, CUSTOMER_CHECKS)
        )
        try:
            self._carry(
                gold, valid_df, lambda df: to_gold(df, as_of, [OPERATION]), self._gate
            )
            dq_status, base_commit = PASSED, gold.commit_of(
                gold.find(self._done).base_version
            )
        except CheckFailedError:
            dq_status, base_commit = FAILED, gold.commit_of()
        row_counts = {
            "silver_rows": merge_commit.row_count,
            "held_rows": held.commit_of().row_count,
        }
        metrics = (
            row_counts
            | {"gold_rows": gold.read().count()}
            | _count_transitions(changes_df, is_held)
        )
        return self._log(
            metrics,
            merge_commit.details["incoming_rows"],
            base_commit.row_count,
            dq_status,
        )

    def _log(
        self, metrics: dict, source_count: int, gold_before_count: int, dq_status: str
    ) -> bool:
        insert_count = metrics["gold_inserted"] + metrics["gold_released"]
        delete_count = metrics["gold_deleted"] + metrics["gold_withdrawn"]
        counts_df = audit.build_counts_df(
            self.spark,
            batch_date=self.day,
            source_count=source_count,
            insert_count=insert_count,
            update_count=metrics["gold_updated"],
            delete_count=delete_count,
        )
        succeeded = (
            dq_status == PASSED
            and gold_before_count + insert_count - delete_count == metrics["gold_rows"]
        )
        metrics = metrics | {
            BATCH_DATE: str(self.day),
            "run_status": SUCCESS if succeeded else FAILED,
        }
        audit_table = VersionedTable(
            self.spark, self.at.audit_log, tags={_JOB_NAME: metrics}
        )
        reconciled_df = reconcile_counts(
            counts_df, gold_before_count, metrics["gold_rows"]
        )
        marks = self._done if succeeded else None
        audit.append_record(
            audit_table, reconciled_df, _JOB_NAME, self.run_time, dq_status, marks
        )
        return succeeded


def run_daily_changes(
    spark: SparkSession, feed: Source, warehouse: str, run_time: datetime
) -> Outcome:
    """Process a change feed's pending batches through all layers, stopping at the first failure.

    The warehouse must have a versioned Silver table. Returns one row per attempted batch date.
    """
    locations = Warehouse(warehouse)
    audit_table = VersionedTable(spark, locations.audit_log)
    passed = True
    if not all(
        VersionedTable(spark, location).latest()
        for location in (locations.held, locations.gold)
    ):
        outputs = locations.gold, locations.held, locations.quality_reports, audit_table
        publish_gold_gated(
            spark, locations.versioned_silver, *outputs, run_time
        ).enforce()
    with open_batch(spark, feed, {**CUSTOMERS.changes.columns, BATCH_DATE: "date"}) as (
        feed_df,
        loss_counts,
    ):
        last_date = audit_table.mark(_LAST_BATCH_DATE_KEY) or ""
        pending_dates = [
            batch_date
            for batch_date in get_delivery_dates(feed_df)
            if str(batch_date) > last_date
        ]
        with day_by_day(feed_df, pending_dates) as batches:
            for batch_date, batch_df in zip(pending_dates, batches, strict=True):
                tasks = _DailyTasks(spark, locations, batch_date, run_time)
                tasks.load(batch_df)
                if not (passed := tasks.publish()):
                    break
    records = (
        commit.details[_JOB_NAME]
        for commit in audit_table.commits()
        if _JOB_NAME in commit.details
    )
    latest_records = list({record[BATCH_DATE]: record for record in records}.values())
    return finish(
        "run_daily_changes",
        create_literal_df(spark, latest_records, _REPORT_COLUMNS),
        passed=passed,
        **loss_counts,
    )
