"""Test that each pair of write jobs gives the same result on the small- and large-table code paths."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from terrace import settings
from terrace.customers import CUSTOMERS
from terrace.errors import DuplicateKeyError, SchemaMismatch, TerraceError
from terrace.plans import bronze, merges, silver, tables
from terrace.sources.deliveries import LINE_COLUMNS
from terrace.sources.versioned import VersionedTable
from tests.building import (
    HEADER,
    RUN_TIME,
    change,
    configured,
    to_csv_line,
    customer,
    customers,
    feed,
    make_df,
)
from tests.comparing import to_multiset

LARGE_TABLE_CONF = {
    settings.MIN_PATCHED_ROWS.name: "1",
    settings.ROWS_PER_BUCKET.name: "20",
}


def changes(spark, step):
    rows = ("U", 1), ("D", 2 * step), ("I", 2 if step == 2 else 500)
    return feed(
        spark,
        *(change(operation, key, step, city=f"step {step}") for operation, key in rows),
    )


def publish_file(spark, table, step):
    lines_df = make_df(
        spark, [(1, 1, HEADER), (1, 2, to_csv_line(customer(900)))], **LINE_COLUMNS
    )
    bronze.publish_conforming(spark, lines_df, table, f"{table}-verdicts")


def make_change_job(job, *job_args):
    return lambda spark, table, step: job(spark, table, changes(spark, step), *job_args)


JOBS = {
    "upsert": make_change_job(merges.merge_upserts),
    "apply": make_change_job(merges.apply_changes),
    "replay": make_change_job(merges.replay_changes),
    "soften": make_change_job(merges.apply_soft_deletes),
    "fold": make_change_job(silver.fold_increment, RUN_TIME),
    "publish": publish_file,
    "compact": lambda spark, table, step: tables.compact_table(spark, table),
}


def outcomes(spark, base_dir):
    def run_last_job(job_names):
        table_path = base_dir / "-".join(("table", *job_names))
        shutil.copytree(base_dir / "-".join(("table", *job_names[:-1])), table_path)
        try:
            JOBS[job_names[-1]](spark, str(table_path), len(job_names))
        except TerraceError as error:
            return type(error)
        table = VersionedTable(spark, str(table_path))
        rows = to_multiset(table.read())
        contents = table.commit_of().contents
        assert (contents.row_count, contents.keys) == (rows.total(), ["customer_id"])
        return rows

    initial_df = customers(spark, *map(customer, range(100)))
    VersionedTable(spark, str(base_dir / "table")).write(
        initial_df, keys=CUSTOMERS.keys
    )
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_last_job, product(JOBS)))
        pairs = list(product(JOBS, repeat=2))
        return dict(zip(pairs, pool.map(run_last_job, pairs), strict=True))


def test_job_pair_results_are_independent_of_table_size(spark, tmp_path):
    small_table_results = outcomes(spark, tmp_path / "small")
    with configured(spark, LARGE_TABLE_CONF):
        assert outcomes(spark, tmp_path / "large") == small_table_results
    errors_by_pair = {
        pair: result
        for pair, result in small_table_results.items()
        if isinstance(result, type)
    }
    assert errors_by_pair == {
        ("publish", "publish"): DuplicateKeyError,
        **{("soften", job): SchemaMismatch for job in ("replay", "fold")},
        **{
            ("fold", job): SchemaMismatch
            for job in ("upsert", "apply", "replay", "soften")
        },
    }
