"""Tests for the CLI, run in the shared test SparkSession."""

import json

import pytest

from tests.builders import (
    to_csv,
    write_stream_file,
    make_line,
    add_row_ids,
    make_order,
    write_export,
)
from tillbook.cli import main
from tillbook.sources.schemas import EXPORT_SCHEMA

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_report_from_single_csv_with_custom_rules(tmp_path, capsys):
    (tmp_path / "july.csv").write_text(to_csv([make_order("a", journal="Wire")]))
    (tmp_path / "rules.json").write_text(json.dumps({"payment_bases": ["Wire"]}))
    report_args = (
        "report",
        "--csv",
        tmp_path / "july.csv",
        tmp_path / "out",
        "2021-07",
        "--prefix",
        "R_",
    )
    assert run("--rules", tmp_path / "rules.json", *report_args) == 0
    assert capsys.readouterr().out == "R_North.csv\n"
    assert "app_wire,app_total" in (tmp_path / "out" / "R_North.csv").read_text()


def test_validate_and_backfill_run_on_imported_csv(tmp_path, capsys):
    (tmp_path / "july.csv").write_text(
        to_csv([make_order("a", "12.345"), make_line("free")])
    )
    export_dir = tmp_path / "export"
    store_dir = tmp_path / "store"
    assert run("import-csv", tmp_path / "july.csv", export_dir) == 0
    assert run("validate", export_dir, store_dir) == 0
    assert run("backfill", export_dir, store_dir, "2021-07", "2021-07") == 0
    assert run("show", store_dir, "daily_sales", "--rows", 31) == 0
    assert run("unused-folders", store_dir) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("2 rows", "bad_number", "12.345", "tables/quarantine/")
    )


def test_show_prints_table_written_by_stream(tmp_path, capsys):
    write_stream_file(
        tmp_path / "inbox", add_row_ids([make_order("a", "12.345")]), EXPORT_SCHEMA
    )
    assert (
        run("stream", "sales", tmp_path / "store", "--export", tmp_path / "inbox") == 0
    )
    assert run("show", tmp_path / "store", "totals", "--partition", "2021-07") == 0
    assert "12.345" in capsys.readouterr().out


def test_query_parameters(spark, small_dir, tmp_path):
    output = f"{tmp_path}/preview"
    assert (
        run("query", "preview_rows", small_dir, "--set", "count=3", "--output", output)
        == 0
    )
    assert spark.read.parquet(output).count() == 3


def test_errors_print_to_stderr_and_exit_nonzero(tmp_path, capsys):
    export_dir = write_export(
        tmp_path / "e", add_row_ids([make_order("a"), make_line("free")])
    )
    (tmp_path / "cut.csv").write_text(to_csv([make_order("a")]) + '"cut off')
    error_cases = {
        (
            "report",
            "--csv",
            tmp_path / "cut.csv",
            tmp_path / "out",
            "2021-07",
        ): "on line 3",
        ("validate", tmp_path / "nowhere", tmp_path / "store"): "does not exist",
        ("validate", export_dir, tmp_path / "store", "--strict"): "1 with bad_number",
        ("report", export_dir, tmp_path / "out", "July"): "YYYY-MM",
        ("query", "nothing", tmp_path): "no query 'nothing'",
        ("query", "preview_rows", tmp_path, "--set", "rows=1"): "takes ['count']",
        ("stream", "alerts", tmp_path / "store"): "needs --payments and --targets",
    }
    for args, message in error_cases.items():
        assert run(*args) == 1
        assert message in capsys.readouterr().err


def test_list_queries_describes_every_query(capsys):
    assert run("list-queries") == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
