"""Erase customers from stored tables, including their version history.

Data files are immutable and the library never deletes them, so each table is rewritten version by
version under a new root. Erasure is complete only after readers switch to the new root and the old
locations, listed in the job result, are deleted with the storage system's own tools.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from terrace.errors import CheckFailedError, SchemaMismatch, TerraceError
from terrace.functions.literals import create_literal_df
from terrace.operators.identity import get_customer_emails, normalize_email
from terrace.operators.skew import broadcast_or_skew_join
from terrace.plans.outcome import Outcome, finish
from terrace.sources.filesystem import HadoopDirectory, ScratchDirectory
from terrace.sources.inputs import BatchInputs, Source
from terrace.sources.table_merge import CHANGE_IMAGES_FOLDER
from terrace.sources.versioned import APPEND, Location, VersionedTable, open_table

_ERASURE_REASON = "_erased_by"
_IDENTIFIER_COLUMNS = {"customer_id": "bigint", "email": "string"}
_COUNT_COLUMNS = ("rows_before", "erased_by_id", "erased_by_email", "rows_after")
_LOG_COLUMNS = {
    "erased_at": "timestamp_ntz",
    "old_location": "string",
    "store_name": "string",
    "table_version": "bigint",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}

_ErasureTagger = Callable[[DataFrame], DataFrame]


def _build_erasure_tagger(
    subjects: DataFrame, identifiers_df: DataFrame, scratch: ScratchDirectory
) -> _ErasureTagger:
    """Return a function that tags each row with its erasure reason: 'id', 'email' or null."""
    ids_df, ids_size = scratch.store_sized(
        subjects.selectExpr("customer_id", "'id' AS by").distinct()
    )
    emails_df = get_customer_emails(identifiers_df).where("address IS NOT NULL")
    owners_by_email = broadcast_or_skew_join(
        emails_df, ids_df, ["customer_id"], size=ids_size
    ).groupBy("address")
    subject_only_df = owners_by_email.agg(expr("every(by IS NOT NULL) AS holds")).where(
        "holds"
    )
    addresses_df, addresses_size = scratch.store_sized(
        subject_only_df.selectExpr("address", "'email' AS by")
    )

    def tag_erasures(df: DataFrame) -> DataFrame:
        id_columns = (name for name in df.columns if name.endswith("customer_id"))
        lookups = [(col(name), ids_df, ids_size) for name in id_columns]
        if _IDENTIFIER_COLUMNS.keys() <= set(df.columns):
            fallback_email = when(isnull("customer_id"), normalize_email(col("email")))
            lookups.append((fallback_email, addresses_df, addresses_size))
        tagged_df = df.withColumn(_ERASURE_REASON, lit(None).cast("string"))
        for join_key, lookup_df, lookup_size in lookups:
            left_df = tagged_df.withColumn("_clue", join_key)
            right_df = lookup_df.toDF("_clue", "_by")
            joined_df = broadcast_or_skew_join(
                left_df, right_df, ["_clue"], size=lookup_size
            )
            tagged_df = joined_df.withColumn(
                _ERASURE_REASON, coalesce(_ERASURE_REASON, "_by")
            ).drop("_clue", "_by")
        return tagged_df

    return tag_erasures


def _copy_without_erased_rows(
    source: VersionedTable, target: VersionedTable, tag_erasures: _ErasureTagger
) -> None:
    """Copy missing versions without erased rows, preserving version numbers, details and marks."""
    base_commit = target.latest()
    for commit in source.commits(after=base_commit and base_commit.version):
        is_append = commit.commit_type == APPEND
        df = source.read_appended(commit) if is_append else source.read(commit.version)
        retained_df = (
            tag_erasures(df).where(isnull(_ERASURE_REASON)).drop(_ERASURE_REASON)
        )
        keys = commit.contents.keys
        partition_by = commit.contents.partition_by
        staged = target.stage(
            retained_df, keys=keys, replace_schema=True, partition_by=partition_by
        )
        details = {
            name: value
            for name, value in commit.details.items()
            if name != CHANGE_IMAGES_FOLDER
        }
        if is_append:
            base_commit = target.append_staged(
                staged, details=details, marks=commit.marks
            )
        else:
            base_commit = target.commit(
                base_commit, commit.commit_type, staged.contents, details, commit.marks
            )


def _count_erasures(tagged_df: DataFrame) -> tuple[int, int, int]:
    count_exprs = (
        f"count_if({_ERASURE_REASON} = '{reason}')" for reason in ("id", "email")
    )
    return tagged_df.selectExpr("count(*)", *count_exprs).first()


def erase_customers(
    spark: SparkSession,
    subjects: Source,
    stores: Sequence[str],
    feeds: Sequence[Source],
    destination: str,
    erasure_log: Location,
    run_time: datetime,
) -> Outcome:
    """Rewrite versioned tables without the given data subjects and log erasure counts per version.

    A row is erased if any column ending in ``customer_id`` matches a subject. A row with no ID is
    erased if its email address is used only by subjects in ``feeds``. Each table is published to
    ``destination`` atomically, and an interrupted run is safe to retry. The old files must be
    deleted separately.

    Raises:
        SchemaMismatch: If a subject's ID cannot be parsed, since that customer would
            otherwise be silently retained.
        CheckFailedError: If a rewritten table, when read back, still contains a subject or is
            missing other rows.
    """
    stores_by_name = {store.rstrip("/").rpartition("/")[2]: store for store in stores}
    if len(stores_by_name) < len(stores):
        raise TerraceError("the stores of one erasure must have different names")
    root = HadoopDirectory(spark, destination)
    log_entries = []
    with BatchInputs(spark) as inputs, ScratchDirectory(spark) as scratch:
        subjects_df = inputs.rows(subjects, {"customer_id": "bigint"})
        if invalid_id_count := inputs.lost.total():
            raise SchemaMismatch(
                f"{invalid_id_count} of the subjects' ids are not whole numbers"
            )
        identifier_dfs = (
            inputs.rows(feed, _IDENTIFIER_COLUMNS).select(*_IDENTIFIER_COLUMNS)
            for feed in feeds
        )
        tag_erasures = _build_erasure_tagger(
            subjects_df, reduce(DataFrame.union, identifier_dfs), scratch
        )
        for name, store in stores_by_name.items():
            source, target = VersionedTable(spark, store), VersionedTable(
                spark, f"{destination}/{name}"
            )
            if not root.has(name):
                _copy_without_erased_rows(
                    source,
                    VersionedTable(spark, f"{target.location}.open"),
                    tag_erasures,
                )
                root.rename(f"{name}.open", name)
            for version in range(source.commit_of().version + 1):
                rows_before, erased_by_id, erased_by_email = _count_erasures(
                    tag_erasures(source.read(version))
                )
                rows_after, *remaining_matches = _count_erasures(
                    tag_erasures(target.read(version))
                )
                if (
                    any(remaining_matches)
                    or rows_after != rows_before - erased_by_id - erased_by_email
                ):
                    raise CheckFailedError(
                        f"version {version} of {target.location} is not as it should be"
                    )
                entry = (
                    run_time,
                    store,
                    name,
                    version,
                    rows_before,
                    erased_by_id,
                    erased_by_email,
                    rows_after,
                )
                log_entries.append(dict(zip(_LOG_COLUMNS, entry, strict=True)))
    log_table = open_table(spark, erasure_log)
    log_commit = log_table.append(create_literal_df(spark, log_entries, _LOG_COLUMNS))
    log_df = log_table.read_appended(log_commit)
    return finish(
        "erase_customers", log_df, stores_to_remove=len(stores), **inputs.lost
    )
