"""Tests for the table store, scratch storage and CSV/XLSX report outputs."""

import io
import zipfile
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, left, lit

from tests.builders import make_df, collect_sorted_rows
from tests.workbooks import read_cells, replace_parts
from tillbook.errors import ConcurrentWriteError, TillbookError
from tillbook.sinks.branch_files import CELLS_SUFFIX, RETIRED_DIR, BranchFiles
from tillbook.sinks.store import Store
from tillbook.sinks.workbook import load_template, build_workbook_archives
from tillbook.sinks.xlsx import Formula, Template, cell_address
from tillbook.storage.scratch import checkpoint_root, materialize, scratch_scope


def make_amounts_df(spark, *rows):
    return make_df(spark, rows, "month string, amount int")


def test_uncommitted_changes_are_not_visible(spark, tmp_path):
    committed_store = Store(spark, tmp_path)
    committed_store.append(
        "sales", make_amounts_df(spark, ("jan", 1), ("feb", 2)), col("month")
    )
    committed_store.commit(step=1)
    uncommitted_store = Store(spark, tmp_path)
    uncommitted_store.replace("sales", make_amounts_df(spark, ("jan", 9)), col("month"))

    reader = Store(spark, tmp_path)
    assert collect_sorted_rows(reader.read("sales")) == [("feb", 2), ("jan", 1)]
    assert reader.progress == {"step": 1}
    assert len(reader.unused_folders()) == 1


def test_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    store = Store(spark, tmp_path)
    partition_col = col("month")
    store.append(
        "sales",
        make_amounts_df(spark, ("jan", 1), ("feb", 2), ("a/b c", 3)),
        partition_col,
    )
    january_files = store.read("sales", ["jan"]).inputFiles()
    store.accumulate(
        "sales", make_amounts_df(spark, ("feb", 5)), ["month"], partition_col, ["feb"]
    )
    store.replace("sales", make_amounts_df(spark), partition_col, only=["a/b c"])
    assert collect_sorted_rows(store.read("sales")) == [("feb", 7), ("jan", 1)]
    assert store.read("sales", ["jan"]).inputFiles() == january_files
    assert store.read("sales", ["never"]).isEmpty()


def test_appends_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.sinks.store.MERGE_FACTOR", 3)
    for batch_id in range(11):
        store = Store(spark, tmp_path)
        store.append("ids", spark.range(batch_id, batch_id + 1, numPartitions=1))
        store.commit()
    stored_df = Store(spark, tmp_path).read("ids")
    assert collect_sorted_rows(stored_df) == [(batch_id,) for batch_id in range(11)]
    assert len(stored_df.inputFiles()) == 3


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(writer="one")
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(writer="other")
    assert Store(spark, tmp_path).progress == {"writer": "one"}


def test_upsert_updates_or_deletes_only_matching_keys(spark, tmp_path):
    store = Store(spark, tmp_path)
    partition_col = left("month", lit(1))
    store.append(
        "sales",
        make_amounts_df(spark, ("jan", 1), ("jun", 2), ("jul", 3), ("may", 4)),
        partition_col,
    )
    keys_df = make_df(spark, [("jan",), ("jul",)], "month string")
    store.upsert("sales", make_amounts_df(spark, ("jan", 9)), keys_df, partition_col)
    assert collect_sorted_rows(store.read("sales")) == [
        ("jan", 9),
        ("jun", 2),
        ("may", 4),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("prefix", ["DSR_", ""])
def test_branch_names_round_trip_through_csv(spark, tmp_path, prefix):
    branches = [
        "",
        "a/b",
        "a%2Fb",
        "..",
        "_x",
        "Zürn",
        "ZÜRN",
        "*",
        'q",\\',
        "\tx\r\ny",
        "NA",
        "007",
    ]
    branches += ["é" * 300, "é" * 301]
    rows = [(branch, day, Decimal("1.5")) for branch in branches for day in (2, 1)]
    df = make_df(spark, rows, "branch string, day int, amount decimal(15,3)")
    filenames = BranchFiles(tmp_path, prefix).write_csv(df, ["day"])
    assert len(filenames) == len(branches) and all(
        name.startswith(prefix) for name in filenames
    )
    assert collect_sorted_rows(BranchFiles(tmp_path, prefix).read_csv(spark)) == sorted(
        rows
    )


def make_branch_days_df(spark, *rows):
    return make_df(spark, rows, "branch string, day int")


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    (tmp_path / "DSR_notes.csv").write_text("mine")
    branch_files = BranchFiles(tmp_path)
    branch_files.write_csv(
        make_branch_days_df(spark, ("North", 1), ("West", 1)), ["day"]
    )
    branch_files.write_csv(
        make_branch_days_df(spark, ("North", 3), ("North", 2)), ["day"]
    )
    assert {path.name: path.read_text() for path in tmp_path.rglob("*.csv")} == {
        "DSR_North.csv": "branch,day\nNorth,2\nNorth,3\n",
        "DSR_notes.csv": "mine",
    }
    assert collect_sorted_rows(branch_files.read_csv(spark)) == [
        ("North", 2),
        ("North", 3),
    ]
    (retired_file,) = (tmp_path / RETIRED_DIR).glob("DSR_*")
    assert retired_file.read_text() == "branch,day\nWest,1\n"
    assert not list(tmp_path.glob("_staging*"))


def test_partial_run_or_different_suffix_preserves_other_files(spark, tmp_path):
    BranchFiles(tmp_path).write_csv(
        make_branch_days_df(spark, ("North", 1), ("West", 1)), ["day"]
    )
    cells_df = make_df(spark, [("North", "A4")], "branch string, cell string")
    BranchFiles(tmp_path, suffix=CELLS_SUFFIX).write_csv(cells_df, ["cell"])
    extra_column_df = make_df(
        spark, [("North", 7, 2)], "branch string, app int, day int"
    )
    BranchFiles(tmp_path, complete=False).write_csv(extra_column_df, ["day"])
    assert collect_sorted_rows(BranchFiles(tmp_path).read_csv(spark)) == [
        ("North", 7, 2),
        ("West", None, 1),
    ]
    assert collect_sorted_rows(
        BranchFiles(tmp_path, suffix=CELLS_SUFFIX).read_csv(spark)
    ) == [("North", "A4")]


def test_rejects_path_traversal_in_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        BranchFiles(tmp_path, "../up_").write_csv(
            make_df(spark, [], "branch string"), []
        )


def test_cell_address_uses_a1_notation():
    assert [cell_address(4, column) for column in (1, 26, 27, 703)] == [
        "A4",
        "Z4",
        "AA4",
        "AAA4",
    ]


def test_template_fill_preserves_styles_and_other_cells():
    sheet_xml = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
        <sheetData><row r="2"><c r="B2" s="7"><f>1+1</f><v>2</v></c><c r="AA2"><v>3</v></c></row>
        <row r="10"><c r="A10"><f>SUM(B2)</f></c></row></sheetData></worksheet>"""
    parts = {
        "xl/worksheets/sheet1.xml": sheet_xml,
        "xl/calcChain.xml": "<c/>",
        "xl/logo.png": "logo",
    }
    template = Template(replace_parts(Template.blank().filled({}), parts))
    cells = {(2, 2): 1.5, (2, 26): "=A<&>\x07", (9, 1): "", (1, 1): Formula("B2*2")}
    workbook = template.filled(cells)
    assert list(read_cells(workbook).items()) == [
        ("A1", Formula("B2*2")),
        *[("B2", 1.5), ("Z2", "=A<&>"), ("AA2", 3.0)],
        ("A9", ""),
        ("A10", Formula("SUM(B2)")),
    ]
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        assert b's="7"' in archive.read("xl/worksheets/sheet1.xml")
        assert archive.read("xl/logo.png") == b"logo"
        assert "xl/calcChain.xml" not in archive.namelist()


def test_template_fill_compresses_only_the_sheet_and_leaves_no_stale_values(
    monkeypatch,
):
    template = Template(Template.blank().filled({(1, 1): "Shop", (2, 2): 9.0}))
    compressed_parts = []
    original_writestr = zipfile.ZipFile.writestr

    def spy_writestr(archive, entry, *args):
        compressed_parts.append(entry.filename)
        original_writestr(archive, entry, *args)

    monkeypatch.setattr(zipfile.ZipFile, "writestr", spy_writestr)
    cell_updates = [
        {(2, 2): 1.0, (3, 1): "a"},
        {(3, 1): 2.0, (2, 2): None},
        {(3, 2): 3.0},
    ]
    assert [read_cells(template.filled(cells)) for cells in cell_updates] == [
        {"A1": "Shop", "B2": 1.0, "A3": "a"},
        {"A1": "Shop", "B2": None, "A3": 2.0},
        {"A1": "Shop", "B2": 9.0, "B3": 3.0},
    ]
    assert compressed_parts == ["xl/worksheets/sheet1.xml"] * 3


@pytest.mark.parametrize("interleaved", [False, True])
def test_builds_complete_archives_without_cell_level_aggregation(
    spark, settings, interleaved
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    archive_ids = [None, *range(70)]
    branches = ["North", "South"]
    common_cells = [(1, 1, None, "Shop"), (2, 1, None, None)]
    rows = [
        (archive_id, branch, *cell)
        for n, archive_id in enumerate(archive_ids)
        for branch in reversed(branches)
        for cell in [*common_cells, (3, 1, float(n), "unused"), (3, 2, None, branch)]
    ]
    if interleaved:
        rows.sort(key=lambda row: row[2:4])
    cell_schema = "row_idx int, col_idx int, num_value double, text_value string"
    cells_df = spark.createDataFrame(rows, f"id bigint, branch string, {cell_schema}")
    archives_df = build_workbook_archives(cells_df, "id", Template.blank())
    archive_rows = sorted(
        archives_df.collect(), key=lambda row: archive_ids.index(row.id)
    )
    assert [row.id for row in archive_rows] == archive_ids
    for n, row in enumerate(archive_rows):
        with zipfile.ZipFile(io.BytesIO(row.archive)) as archive:
            assert (
                archive.namelist() == row.files == ["DSR_North.xlsx", "DSR_South.xlsx"]
            )
            assert [read_cells(archive.read(name)) for name in row.files] == [
                {"A1": "Shop", "A2": None, "A3": n, "B3": branch} for branch in branches
            ]
    plan = archives_df._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "FlatMapGroups" not in plan


def test_load_template_requires_report_sheet(spark, tmp_path):
    path = tmp_path / "template.xlsx"
    path.write_bytes(Template.blank().filled({(1, 1): "Zürn"}))
    assert read_cells(load_template(spark, path).filled({})) == {"A1": "Zürn"}
    with pytest.raises(TillbookError, match="sheet JULY"):
        load_template(spark, path, "JULY")
