"""Test CLI commands, exit codes and support for entities other than customers."""

import json

import pytest

from terrace.cli import JOBS, build_parser, main
from terrace.sources.inputs import read_table
from terrace.sources.versioned import VersionedTable
from tests.building import customer, customers
from tests.comparing import to_multiset


def test_every_job_has_a_command_with_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_invalid_input_exits_with_code_1(spark, at, capsys):
    VersionedTable(spark, at.silver).write(customers(spark, customer(3)))
    assert main(["show-table", "--target", at.silver, "--version", "0"]) == 0
    assert "c3@mail.example" in capsys.readouterr().out
    assert main(["show-table", "--target", at.silver, "--version", "1"]) == 1


def test_custom_entity_requires_only_spec_and_rules(spark, at, tmp_path):
    spec_path, rules_path, prices_path = (
        tmp_path / name for name in ("spec.json", "rules.json", "prices.csv")
    )
    columns = {"sku": "string", "unit price": "double", "seen": "date"}
    spec_options = {"keys": ["sku"], "order": "seen", "trim": ["sku"], "upper": ["sku"]}
    spec_path.write_text(json.dumps({"columns": columns, **spec_options}))
    rules_path.write_text(
        json.dumps([{"kind": "NotNull", "name": "priced", "column": "unit price"}])
    )
    entity_args = ["--spec", str(spec_path), "--target", at.silver]
    quality_command = [
        "check-quality",
        "--source",
        at.silver,
        "--reports",
        at.quality_reports,
    ]

    assert main(["create-table", *entity_args]) == 0
    prices_path.write_text("seen,sku,unit price\n2026-01-02, a1,2.5\n2026-01-01,A1,9\n")
    assert main(["merge-upserts", *entity_args, "--batch", str(prices_path)]) == 0
    assert main([*quality_command, "--rules", str(rules_path)]) == 0
    prices_path.write_text("seen,sku,unit price\n2026-01-01,b2,\n")
    assert main(["merge-upserts", *entity_args, "--batch", str(prices_path)]) == 0
    assert main([*quality_command, "--rules", str(rules_path)]) == 1
    assert to_multiset(read_table(spark, at.silver).drop("seen")) == to_multiset(
        [("A1", 2.5), ("B2", None)]
    )


def test_runs_query_by_name_and_writes_output(spark, at, delivered_dir):
    options = ["--name", "quality.quality_by_batch", "--data-dir", delivered_dir]
    assert main(["run-query", *options, "--output", at.path("result")]) == 0
    assert read_table(spark, at.path("result")).count() > 0
