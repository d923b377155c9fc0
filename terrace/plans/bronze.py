"""Raw ingestion jobs. ``source`` is a directory of CSVs with headers or a table of their lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrays_overlap, expr, lit

from terrace.customers import CUSTOMERS
from terrace.plans.outcome import PREVIEW_ROWS, Outcome, finish, logger
from terrace.sources.deliveries import HEADER_MATCHES, Deliveries
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import Source, read_deliveries
from terrace.sources.table_merge import append_rows
from terrace.sources.versioned import Location, open_table
from terrace.spec import TableSpec


def profile_source(spark: SparkSession, source: Source) -> Outcome:
    """Log a preview and return each file's inferred schema. No declared schema is required."""
    with ScratchDirectory(spark) as scratch:
        deliveries = read_deliveries(spark, source, scratch)
        for row in deliveries.preview(PREVIEW_ROWS).collect():
            logger.info(
                "file %d line %d: %s",
                row.file_id,
                row.line_no,
                ", ".join(row["values"]),
            )
        return finish(
            "profile_source",
            ScratchDirectory(spark).store(deliveries.inferred_schemas()),
        )


def ingest_bronze(
    spark: SparkSession,
    source: Source,
    bronze: Location,
    file_report: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Overwrite Bronze with typed rows from the files whose header matches the schema.

    The report has one row per file, including empty files. It lists the missing and unexpected
    columns of each file that was not ``loaded``.
    """
    with ScratchDirectory(spark) as scratch:
        deliveries = read_deliveries(spark, source, scratch)
        report_df = deliveries.header_report(spec.columns).withColumn(
            "loaded", expr(HEADER_MATCHES)
        )
        return _ingest_deliveries(
            "ingest_bronze", deliveries, spec.columns, report_df, bronze, file_report
        )


def ingest_drifted(
    spark: SparkSession,
    source: Source,
    bronze: Location,
    file_report: Location,
    admit: Mapping[str, str] | None = None,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Overwrite Bronze with all files that have the key columns, unioned by column name.

    The Bronze schema is extended with the columns in ``admit``. The report lists each file's
    schema drift as missing and dropped columns.
    """
    columns = {**spec.columns, **(admit or {})}
    is_missing_key = arrays_overlap("missing", lit(list(spec.keys)))
    with ScratchDirectory(spark) as scratch:
        deliveries = read_deliveries(spark, source, scratch)
        report_df = deliveries.header_report(columns).withColumnRenamed(
            "unexpected", "dropped"
        )
        report_df = report_df.withColumn("loaded", ~is_missing_key)
        return _ingest_deliveries(
            "ingest_drifted", deliveries, columns, report_df, bronze, file_report
        )


def _ingest_deliveries(
    job_name: str,
    deliveries: Deliveries,
    columns: Mapping[str, str],
    report_df: DataFrame,
    bronze: Location,
    file_report: Location,
) -> Outcome:
    table, report_table = (
        open_table(report_df.sparkSession, location)
        for location in (bronze, file_report)
    )
    rejected_observation = Observation()
    report_commit = report_table.write(
        report_df.observe(
            rejected_observation, expr("count(nullif(loaded, true)) AS files")
        )
    )
    accepted_files_df = report_table.read(report_commit.version).where("loaded")
    typed_df = deliveries.counted(report_commit.row_count).rows(
        columns, accepted_files_df
    )
    commit = table.write(typed_df, replace_schema=True)
    bronze_df = table.read(commit.version)
    return finish(
        job_name,
        bronze_df,
        bronze_rows=commit.row_count,
        refused_files=rejected_observation.get["files"],
    )


def quarantine_faulty_lines(
    spark: SparkSession,
    source: Source,
    quarantine: Location,
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Quarantine lines that lose data when parsed, verbatim, so they can be fixed upstream."""
    table = open_table(spark, quarantine)
    with ScratchDirectory(spark) as scratch:
        commit = table.write(
            read_deliveries(spark, source, scratch).line_faults(spec.columns)
        )
    return finish(
        "quarantine_faulty_lines", table.read(commit.version), faults=commit.row_count
    )


def publish_conforming(
    spark: SparkSession, source: Source, target: Location, verdicts: Location
) -> Outcome:
    """Append the files whose column names and types match the table's schema, in one commit.

    Other files are rejected entirely. Returns the stored validation results, listing each rejected
    file's missing, unexpected and mistyped columns. A keyed table accepts only new keys.
    """
    table = open_table(spark, target)
    validation_table = open_table(spark, verdicts)
    columns = table.commit_of().contents.columns
    with ScratchDirectory(spark) as scratch:
        deliveries = read_deliveries(spark, source, scratch)
        validation_commit = validation_table.write(deliveries.conformity(columns))
        validation_df = validation_table.read(validation_commit.version)
        accepted_df = deliveries.counted(validation_commit.row_count).rows(
            columns, validation_df.where("accepted")
        )
        commit = append_rows(table, accepted_df.select(*columns))
    return finish(
        "publish_conforming", validation_df, published_rows=commit.details["inserted"]
    )
