"""Tests for the monthly report, using a small export with hand-calculated expected values."""

import csv
import io
import zipfile

import pytest

from tests.builders import (
    to_csv,
    make_line,
    add_row_ids,
    make_order,
    collect_sorted_rows,
    write_export,
)
from tests.workbooks import read_cells
from tillbook.errors import MissingColumnsError, RejectedRowsError, UnreadableFilesError
from tillbook.jobs.monthly_report import (
    CELLS,
    WORKBOOK,
    ReportOptions,
    get_quarantine_store,
    write_report,
    write_report_from_csv,
)
from tillbook.jobs.quarantine import QUARANTINE
from tillbook.operators.layout import Block
from tillbook.queries import monthly
from tillbook.rules import SalesRules
from tillbook.sinks.branch_files import CELLS_SUFFIX, BranchFiles
from tillbook.sinks.xlsx import Formula, Template
from tillbook.sources.schemas import EXPORT_COLUMNS

# Synthetic orders. Order o8 has no subtotal on its first row, so its line is attributed to o7.
RECORDS = """\
o1,North Till 1,2021-07-01 09:15:00,Posted,26,A,Clerk 1,Cash Drawer,Dog Food,Food,10,2.0,10.0,,18
,,,,,,,,Full Groom,Grooming Service,12.000,1.0,,1.0,11.000
,,,,,,,,Loyalty Reward,Discount,'-3.000,1.0,,,'-3.000
o2,North Till 2,2021-07-01 11:00:00,Posted,38,,Clerk 2,Card Terminal,Gift-Coupon 20,Gifts,20,1,,,20
,,,,,,,,"Leash, 6"" red",Accessories,5.000,1.0,,,5.000
,,,,,,,,Promo,Discount,'-2.000,1.0,,,'-2.000
,,,,,,,,Bath Pass,All / Service-Bathclub,15.000,1.0,,,15.000
,,,,,,,Cash Drawer,,,,,,,
o3,North Till 1,2021-07-03 10:00:00,Posted,'-9,A,Clerk 1,Credit Note,Dog Food,Food,10,'-1,10,,'-9
o4,North Till 1,2021-07-03 12:00:00,Posted,22,B,Clerk 1,Talabat Credit,Litter,Hygiene,4,2.0,,,8
,,,,,,,,Nail Trim,Grooming Service,14.000,1.0,,,14.000
o5,South Mall 1,2021-07-31 23:59:59,Posted,9,C,Clerk 3,Credit Card,Bulk Seed,Food,4,2.5,10.0,,9
o6,South Mall 1,2021-07-31 08:00:00,Posted,1'207,D,Clerk 3,Cash Drawer,Tank,Tanks,1'200,1,,,1'200
,,,,,,,Card Terminal,Fish Food,Food,7.000,1.0,,,7.000
o7,South Mall 1,2021-07-15 13:00:00,Posted,6,E,Clerk 3,Bank Transfer,Chew Toy,Toys,6,1.0,,,6
o8,North Till 1,2021-07-20 10:00:00,Posted,3,F,Clerk 1,Cash Drawer,Comment,Misc,,,,,
,,,,,,,,Treats,Food,3.000,1.0,,,3.000
o9,West,2021-08-01 00:00:00,Cancelled,5,G,Clerk 4,Insta Cash,Collar,Accessories,5,1.0,,,5
"""
ROWS = [
    {name: value or None for name, value in zip(EXPORT_COLUMNS, record)}
    for record in csv.reader(io.StringIO(RECORDS))
]
EXPECTED_AMOUNTS = {
    ("North", 1): dict(
        cash_p=15, card_p=3, loyalty_p=3, discount_p=4, cash_g=11, discount_g=1
    ),
    ("North", 3): dict(
        credit_note_p=-9, discount_p=-1, refunds_p=10, app_credit_talabat=8, app_total=8
    ),
    ("South", 15): dict(app_unmatched=9, app_total=9),
    ("South", 31): dict(cash_p=1200, card_p=7, app_credit=9, app_total=9),
}
APP_COLUMNS = [
    "app_credit_talabat",
    "app_unmatched",
    "app_credit",
    "app_cash_insta",
    "app_total",
]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("export") / "e.parquet", add_row_ids(ROWS)[::-1]
    )


def collect_nonzero_amounts(report_df):
    """Return the non-zero amounts, keyed by branch and day of month."""
    daily_amounts = {
        (row.branch, row.date.day): {
            name: row[name] for name in report_df.columns[2:] if row[name]
        }
        for row in report_df.collect()
    }
    return {key: amounts for key, amounts in daily_amounts.items() if amounts}


def test_writes_one_file_per_branch_with_expected_amounts(spark, export, tmp_path):
    run = write_report(spark, export, tmp_path, "2021-07")
    assert run.files == ["DSR_North.csv", "DSR_South.csv", "DSR_West.csv"]
    report_df = BranchFiles(tmp_path).read_csv(spark)
    assert report_df.count() == 3 * 31
    assert report_df.columns[-5:] == APP_COLUMNS
    assert collect_nonzero_amounts(report_df) == EXPECTED_AMOUNTS
    with open(tmp_path / "DSR_West.csv", newline="") as inactive_branch_file:
        days = [row["date"] for row in csv.DictReader(inactive_branch_file)]
    assert days == [f"2021-07-{day:02d}" for day in range(1, 32)]


def test_legacy_mode_zeroes_payment_types_not_shared_across_channels(
    spark, export, tmp_path
):
    run = write_report(
        spark, export, tmp_path, "2021-07", "OLD_", ReportOptions(legacy=True)
    )
    report_df = BranchFiles(tmp_path, "OLD_").read_csv(spark)
    zeroed_columns = ("card_p", "credit_note_p", "app_credit_talabat")
    assert report_df.columns[-5:] == APP_COLUMNS
    assert collect_nonzero_amounts(report_df) == {
        key: {
            name: amount
            for name, amount in amounts.items()
            if name not in zeroed_columns
        }
        for key, amounts in EXPECTED_AMOUNTS.items()
    }
    app_amounts = collect_nonzero_amounts(
        run.report.summary().select("branch", "date", "app_shown")
    )
    assert app_amounts == {
        ("South", 15): {"app_shown": 9},
        ("South", 31): {"app_shown": 9},
    }


def test_order_split_across_csv_files_produces_same_report(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(to_csv(ROWS[:2]))
    (input_dir / "2.csv").write_text(
        to_csv([make_line("1d"), *ROWS[2:]], EXPORT_COLUMNS[::-1])
    )
    write_report_from_csv(spark, input_dir, output_dir, "2021-07")
    (input_dir / "3.csv").write_text(to_csv(ROWS) + '"cut off')
    with pytest.raises(UnreadableFilesError, match="3.csv has broken_quoting"):
        write_report_from_csv(spark, input_dir, output_dir, "2021-07")
    assert (
        collect_nonzero_amounts(BranchFiles(output_dir).read_csv(spark))
        == EXPECTED_AMOUNTS
    )
    store = get_quarantine_store(spark, output_dir)
    ((source_file, *details),) = collect_sorted_rows(
        store.read(QUARANTINE), "source_file", "source_line", "subtotal"
    )
    assert source_file.endswith("2.csv") and details == [2, "1d"]


def test_unknown_branch_gets_zero_filled_sheet_with_all_app_columns(
    spark, export, tmp_path
):
    options = ReportOptions(form=CELLS, branch="north")
    run = write_report(spark, export, tmp_path, "2020-02", options=options)
    assert run.files == ["DSR_north~cells.csv"]
    cells = collect_sorted_rows(
        BranchFiles(tmp_path, suffix=CELLS_SUFFIX).read_csv(spark)
    )
    assert cells == collect_sorted_rows(run.report.cells())
    assert len(cells) == 13 * 29 + 5 * 30
    assert {number for *_, number, _ in cells} == {None, 0}
    headers = ["Credit|Talabat", "", "Credit", "Cash|Insta", "Total"]
    assert cells[:5] == [
        ("north", 3, column, None, text) for column, text in enumerate(headers, 26)
    ]


def test_workbooks_include_totals_and_blank_target_cells(spark, export, tmp_path):
    run = write_report(
        spark, export, tmp_path, "2021-07", options=ReportOptions(WORKBOOK)
    )
    assert run.files == ["DSR_North.xlsx", "DSR_South.xlsx", "DSR_West.xlsx"]
    cells = read_cells((tmp_path / "DSR_North.xlsx").read_bytes())
    expected = {"A4": "2021-07-01", "D3": "Product cash", "D4": 15, "L4": 11}
    expected |= {"Z6": 8, "AD3": "Total"}
    expected |= {
        "D35": Formula("SUM(D4:D34)"),
        "B38": None,
        "C38": Formula("D35+E35+F35"),
    }
    assert {address: cells[address] for address in expected} == expected

    north_only_export = write_export(tmp_path / "north", add_row_ids(ROWS[:3]))
    write_report(
        spark, north_only_export, tmp_path, "2021-07", options=ReportOptions(WORKBOOK)
    )
    assert [path.name for path in tmp_path.rglob("*.xlsx")] == ["DSR_North.xlsx"]


def test_workbooks_use_template_from_data_dir(spark, small_dir, tmp_path):
    manifest = monthly.branch_workbooks(
        spark, small_dir, output_dir=str(tmp_path)
    ).collect()
    assert {row.file_name for row in manifest} == {
        path.name for path in tmp_path.glob("*.xlsx")
    }
    with zipfile.ZipFile(tmp_path / manifest[0].file_name) as workbook:
        assert b'name="Targets"' in workbook.read("xl/workbook.xml")
        assert (
            sum(b"2021-07-31" in workbook.read(name) for name in workbook.namelist())
            == 1
        )


def test_template_layout_and_rules_are_configurable(spark, export, tmp_path):
    options = ReportOptions(
        form=WORKBOOK,
        branch="North",
        rules=SalesRules(excluded_product_words=(), shop_payment_types=("Card",)),
        layout=[Block(2, 2, ["card_p", "tips"])],
        template=Template(Template.blank().filled({(1, 1): "Our shop"})),
    )
    write_report(spark, export, tmp_path, "2021-07", options=options)
    cells = read_cells((tmp_path / "DSR_North.xlsx").read_bytes())
    assert len(cells) == 1 + 2 * 31
    assert (cells["A1"], cells["B2"], cells["C2"]) == ("Our shop", 23, 0)


def test_strict_mode_quarantines_and_fails_but_tolerates_missing_keys(spark, tmp_path):
    rows = add_row_ids(
        [
            make_order("a", salesperson=None),
            make_line("1,5"),
            make_order("b", order_date="1/7/21"),
        ]
    )
    strict_options = ReportOptions(strict=True)
    output_dir = tmp_path / "out"
    with pytest.raises(RejectedRowsError, match="1 with bad_date .* 1 with bad_number"):
        write_report(
            spark,
            write_export(tmp_path / "a", rows),
            output_dir,
            "2021-07",
            options=strict_options,
        )
    assert not list(output_dir.glob("*.csv"))
    quarantine_df = get_quarantine_store(spark, output_dir).read(QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "row_id", "reason", "subtotal") == [
        (1, "missing_key", "5"),
        (2, "bad_number", "1,5"),
        (3, "bad_date", "5"),
    ]
    write_report(
        spark,
        write_export(tmp_path / "b", rows[:1]),
        output_dir,
        "2021-07",
        options=strict_options,
    )
    assert get_quarantine_store(spark, output_dir).read(QUARANTINE).count() == 1


def test_rejects_export_with_missing_column(spark, export, tmp_path):
    spark.read.parquet(export).withColumnRenamed("status", "extra").write.parquet(
        f"{tmp_path}/e"
    )
    with pytest.raises(MissingColumnsError, match=r"\['status'\]"):
        write_report(spark, tmp_path / "e", tmp_path / "out", "2021-07")
