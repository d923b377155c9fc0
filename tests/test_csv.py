"""Real CSV files, in and out. The corrupted lines are made up for the tests."""

import csv
import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from terrace.customers import CUSTOMERS
from terrace.errors import SchemaMismatch
from terrace.functions import parsing
from terrace.plans import bronze
from terrace.plans.merges import merge_upserts, replay_changes
from terrace.plans.tables import create_table
from terrace.sources.csv_export import CsvExport
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import BatchInputs, read_deliveries, read_table
from tests.building import (
    HEADER,
    change,
    cities_by_customer,
    configured,
    to_csv_line,
    customer,
    feed,
    make_df,
    write_csv,
)
from tests.comparing import to_multiset


def parse_lines(spark, lines):
    fields = parsing.split_fields(col("line"))
    rows = (
        make_df(spark, [(line,) for line in lines], line="string")
        .select(fields)
        .collect()
    )
    return [row[0] for row in rows]


def as_field(text):
    if "," not in text and '"' not in text:
        return text
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text(',"\\ aé😀\t', max_size=6), min_size=1), min_size=20))
def test_arbitrary_fields_round_trip(spark, records):
    lines = [",".join(map(as_field, fields)) for fields in records]
    assert parse_lines(spark, lines) == records


def test_million_character_field_is_not_truncated(spark):
    text = 'a,"' * 333_334
    assert parse_lines(spark, [f"1,{as_field(text)},2"]) == [["1", text, "2"]]


@pytest.mark.parametrize(
    ("sql_type", "sound", "unsound"),
    [
        (
            "bigint",
            {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)},
            [" 7", "7\n", "7.0", "1e3", "9223372036854775808", "-", "٣"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            ["2025-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)},
            [
                "2026-03-08",
                "2026-06-31 01:00:00",
                "2026-03-08 24:00:00",
                "2026-03-08 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_strict_casts_valid_values_and_nulls_invalid_ones(
    spark, sql_type, sound, unsound
):
    text_df = make_df(spark, [(text,) for text in (*sound, *unsound)], text="string")
    parsed_df = text_df.select("text", parsing.parse_strict(col("text"), sql_type))
    assert dict(parsed_df.collect()) == sound | dict.fromkeys(unsound)


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "in box"
    columns = list(CUSTOMERS.columns)
    write_csv(
        input_dir / "1.csv", customer(1, city=" Elm "), customer(2, signup_date="soon")
    )
    write_csv(input_dir / "2.csv", customer(3, email=None), columns=columns[::-1])
    write_csv(
        input_dir / "3.csv",
        customer(4, tier="gold"),
        columns=[*columns[:5], "tier", *columns[6:]],
    )
    with gzip.open(
        input_dir / "4.csv.gz", "wt", encoding="utf-8-sig", newline=""
    ) as gzip_file:
        gzip_file.write(f"{HEADER}\r\n\r\n{to_csv_line(customer(5))}\r\n")
    return str(input_dir)


def test_ingest_maps_columns_by_header_and_rejects_mismatched_files(
    spark, at, delivery
):
    result = bronze.ingest_bronze(spark, delivery, at.bronze, at.file_report)
    signup_date = date(2024, 1, 15)
    loaded_df = result.rows.select(
        "file_id", "line_no", "customer_id", "city", "signup_date"
    )
    assert set(to_multiset(loaded_df)) == {
        (1, 2, 1, " Elm ", signup_date),
        (1, 3, 2, "Elm", None),
        (2, 2, 3, "Elm", signup_date),
        (4, 3, 5, "Elm", signup_date),
    }
    assert result.counts == {"bronze_rows": 4, "refused_files": 1}
    rejected_file = read_table(spark, at.file_report).where("NOT loaded").first()
    assert rejected_file.file_path.endswith("3.csv")
    assert (rejected_file.missing, rejected_file.unexpected) == (["state"], ["tier"])

    rerun_result = bronze.ingest_bronze(
        spark, f"{delivery}/2.csv", at.bronze, at.file_report
    )
    assert [row.customer_id for row in rerun_result.rows.collect()] == [3]


def test_publishes_only_files_with_matching_column_names_and_types(spark, at, delivery):
    create_table(spark, at.bronze)
    report_df = bronze.publish_conforming(
        spark, delivery, at.bronze, at.path("verdicts")
    ).rows
    assert dict(report_df.select("file_id", "mistyped").collect()) == {
        1: ["signup_date"],
        2: [],
        3: None,
        4: [],
    }
    assert {row.customer_id for row in read_table(spark, at.bronze).collect()} == {3, 5}


def test_files_with_schema_drift_are_unioned_by_name_and_reported(spark, at, delivery):
    result = bronze.ingest_drifted(
        spark, delivery, at.bronze, at.file_report, {"tier": "string"}
    )
    assert to_multiset(result.rows.select("state", "tier")) == {
        ("North", None): 4,
        (None, "gold"): 1,
    }
    report_df = read_table(spark, at.file_report).select("missing", "dropped", "loaded")
    assert to_multiset(report_df) == {
        (("tier",), (), True): 3,
        (("state",), (), True): 1,
    }


def test_ingest_reports_empty_file_and_cleans_up_scratch_files(
    spark, at, delivery, tmp_path
):
    Path(delivery, "2 b.csv").touch()
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            result = bronze.ingest_bronze(spark, delivery, at.bronze, at.file_report)
    assert result.counts == {"bronze_rows": 4, "refused_files": 2}
    report_df = read_table(spark, at.file_report).selectExpr("file_id", "size(missing)")
    assert dict(report_df.collect()) == {1: 0, 2: 10, 3: 0, 4: 1, 5: 0}
    assert list((tmp_path / "shared").iterdir()) == []


def test_merge_counts_unparseable_csv_values(spark, at, tmp_path):
    rows = (
        customer(1, updated_at="2021-01-01T00:00:00"),
        customer(" "),
        customer(3, None),
    )
    create_table(spark, at.silver)
    counts = merge_upserts(
        spark, at.silver, write_csv(tmp_path / "a.csv", *rows)
    ).counts
    parse_failures = {
        name: count for name, count in counts.items() if name.startswith("lost")
    }
    assert parse_failures == {
        "lost_customer_id": 1,
        "lost_signup_date": 0,
        "lost_updated_at": 1,
    }


def test_profile_logs_preview_and_infers_types(spark, delivery, caplog):
    with caplog.at_level("INFO", "terrace"):
        profile_df = bronze.profile_source(spark, delivery).rows.where(
            "column_name = 'signup_date'"
        )
    assert "file 1 line 2: customer_id=1, first_name=Ada" in caplog.text
    inferred_types = dict(profile_df.select("file_id", "inferred_type").collect())
    assert inferred_types == {1: "string", 2: "date", 3: "date", 4: "date"}


def test_schema_mismatch_in_one_file_rejects_entire_batch(spark, delivery):
    with pytest.raises(
        SchemaMismatch, match=r"3\.csv: missing columns \['state'\]"
    ), BatchInputs(spark) as inputs:
        inputs.rows(delivery, CUSTOMERS.columns)


def test_csv_changes_are_replayed_in_file_and_line_order(spark, at, tmp_path):
    columns = CUSTOMERS.changes.columns
    input_dir = tmp_path / "changes"
    write_csv(
        input_dir / "1.csv",
        change("I", 2),
        change("I", 1),
        change("D", 2),
        columns=columns,
    )
    write_csv(input_dir / "2.csv", change("U", 1, 1, city="Oak"), columns=columns)
    create_table(spark, at.silver)
    assert cities_by_customer(
        replay_changes(spark, at.silver, str(input_dir)).rows
    ) == {1: "Oak"}
    with pytest.raises(SchemaMismatch, match="record_id is missing"):
        replay_changes(spark, at.silver, feed(spark, change("D", 1)).drop("record_id"))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, as_if_large):
    for name, line_count in (("a", 3000), ("b", 1), ("c", 700)):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{n}\n" for n in range(1, line_count + 1))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_deliveries(
            spark, str(tmp_path), ScratchDirectory(spark)
        ).lines.collect()
    assert all(int(line.line_text) == line.line_no for line in lines)
    assert to_multiset((line.file_id,) for line in lines) == {
        (1,): 3000,
        (2,): 1,
        (3,): 700,
    }


def test_export_is_sorted_across_files_and_preserves_values(spark, at):
    texts = [
        " a ",
        "\tb",
        'c"',
        '""',
        "d,e",
        "f\ng",
        "h\r\ni",
        "j\rk",
        "\\",
        '\\"',
        "#",
        "😀",
        "\0",
    ]
    texts += ["x" * 50_000, "null", None, "\n", " "]
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    records = [(key, texts[key % len(texts)], timestamp) for key in range(-5, 95)]
    df = make_df(
        spark, reversed(records), key="bigint", text="string", at="timestamp_ntz"
    )
    export = CsvExport(spark, at.path("export"), rows_per_file=7)
    export.replace(df.limit(3), ["key"])
    export.replace(df, ["key"])

    assert to_multiset(export.read()) == to_multiset(records)
    assert to_multiset(export.read_numbered()) == to_multiset(
        (i, *record) for i, record in enumerate(records, 1)
    )
    csv_reader_records = []
    for path in sorted(Path(export.current_folder()).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows = list(csv.DictReader(file))
        csv_reader_records += [(int(row["key"]), row["text"] or None) for row in rows]
    assert csv_reader_records == [record[:2] for record in records]
