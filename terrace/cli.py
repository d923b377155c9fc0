"""Command-line interface: one subcommand per job, with options derived from its parameters.

The exit code is 0 if the job passed and 1 if a check or task failed or its input was rejected.
"""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any, get_args

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrace.errors import TerraceError
from terrace.operators.quality import Rule
from terrace.plans import (
    audit,
    backfill,
    backlog,
    bronze,
    daily_run,
    end_to_end,
    erasure,
    feeds,
    gold,
    marts,
    master_data,
    merges,
    models,
    quality,
    silver,
    tables,
)
from terrace.plans.outcome import PREVIEW_ROWS, Outcome, finish, logger
from terrace.session import session_builder
from terrace.sources.inputs import Source
from terrace.sources.versioned import Location, open_table
from terrace.spec import TableSpec
from terrace.streaming.bronze import stream_bronze
from terrace.streaming.change_log import stream_distinct_changes, stream_hourly_counts
from terrace.streaming.inbox import Inbox
from terrace.streaming.tables import stream_changes, stream_counts, stream_upserts


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: Location | None = None
) -> Outcome:
    """Run a query by name, e.g. 'gold.signup_cohorts', and optionally write its result."""
    module_name, _, func_name = name.rpartition(".")
    df = getattr(importlib.import_module(f"terrace.queries.{module_name}"), func_name)(
        spark, data_dir
    )
    if output is not None:
        table = open_table(spark, output)
        df = table.read(table.write(df).version)
    return finish(name, df)


JOBS = (
    bronze.profile_source,
    bronze.ingest_bronze,
    bronze.ingest_drifted,
    bronze.quarantine_faulty_lines,
    bronze.publish_conforming,
    silver.load_silver,
    silver.fold_increment,
    silver.publish_silver,
    silver.reload_from_extract,
    silver.quarantine_dropped,
    merges.merge_upserts,
    merges.merge_csv_files,
    merges.apply_changes,
    merges.replay_changes,
    merges.apply_soft_deletes,
    merges.quarantine_changes,
    merges.derive_changes,
    backlog.merge_daily_upserts,
    backlog.catch_up_changes,
    backlog.load_above_watermark,
    backfill.store_deliveries,
    backfill.backfill_changes,
    gold.publish_gold,
    gold.publish_gold_gated,
    gold.refresh_gold,
    gold.count_groups,
    gold.adjust_counts,
    gold.export_gold,
    marts.publish_order_mart,
    marts.publish_star_schema,
    quality.check_quality,
    quality.report_rules,
    audit.audit_declared,
    audit.audit_applied,
    audit.show_audit_log,
    end_to_end.run_scheduled_load,
    end_to_end.load_all_feeds,
    daily_run.run_daily_changes,
    feeds.publish_history,
    feeds.update_history,
    feeds.recover_rejected,
    feeds.summarise_days,
    master_data.publish_golden_records,
    master_data.resolve_duplicates,
    master_data.publish_repaired_places,
    models.train_match_model,
    models.train_deactivation_model,
    tables.create_table,
    tables.show_table,
    tables.show_history,
    tables.show_changes,
    tables.restore_version,
    tables.compact_table,
    tables.show_expired,
    erasure.erase_customers,
    stream_bronze,
    stream_upserts,
    stream_changes,
    stream_counts,
    stream_distinct_changes,
    stream_hourly_counts,
    run_query,
)


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(";"))


def _read_json(path: str) -> Any:
    def lists_to_tuples(fields: dict[str, Any]) -> dict[str, Any]:
        return {
            name: tuple(v) if isinstance(v, list) else v for name, v in fields.items()
        }

    return json.loads(Path(path).read_text(), object_hook=lists_to_tuples)


def _spec_file(path: str) -> TableSpec:
    """Load a ``TableSpec`` from a JSON object containing its fields."""
    return TableSpec(**_read_json(path))


def _rules_file(path: str) -> list[Rule]:
    """Load quality rules from a JSON list of objects, each naming its rule class in ``kind``."""
    rule_classes = {rule_class.__name__: rule_class for rule_class in get_args(Rule)}
    return [rule_classes[fields.pop("kind")](**fields) for fields in _read_json(path)]


# argparse settings for each parameter type. Parameters of other types keep their defaults.
_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    **{hint: {} for hint in (str, str | None, Source, Location, Location | None)},
    **{hint: {"type": int} for hint in (int, int | None)},
    **{hint: {"nargs": "+"} for hint in (Sequence[str], Sequence[Source])},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Mapping[str, str] | None: {"type": _pairs, "metavar": "NAME=TYPE;..."},
    TableSpec: {"type": _spec_file, "metavar": "JSON_FILE"},
    Sequence[Rule]: {"type": _rules_file, "metavar": "JSON_FILE"},
}


def _add_options(parser: argparse.ArgumentParser, job: Callable, now: datetime) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        hint = parameter.annotation
        if hint is Inbox:
            _add_options(parser, Inbox, now)
        elif hint in _OPTIONS_BY_TYPE:
            default = {datetime: now, date: now.date()}.get(hint, parameter.default)
            kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS_BY_TYPE[hint], **kwargs
            )


def _build_job_arguments(job: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    arguments = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is Inbox:
            arguments[name] = Inbox(**_build_job_arguments(Inbox, options))
        elif name in options:
            arguments[name] = options[name]
    return arguments


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="terrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    now = datetime.now(UTC).replace(tzinfo=None)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job, now)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the schema and first rows of its result, and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    builder = session_builder(f"terrace {options.job.__name__}")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        result = options.job(spark, **_build_job_arguments(options.job, vars(options)))
    except TerraceError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    result.rows.printSchema()
    result.rows.show(PREVIEW_ROWS, truncate=False)
    return 0 if result.passed else 1
