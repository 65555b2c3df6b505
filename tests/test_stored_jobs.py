"""Tests that store-backed jobs give the same result when interrupted, rerun or run out of order."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import (
    to_csv,
    make_df,
    make_line,
    add_row_ids,
    make_order,
    collect_sorted_rows,
    write_export,
    write_tables,
)
from tests.workbooks import read_cells
from tillbook.jobs import uploads, warehouse
from tillbook.jobs.backfill import backfill_months, read_months
from tillbook.jobs.incremental_totals import read_totals, update_totals
from tillbook.jobs.quarantine import QUARANTINE
from tillbook.plans import totals, trends
from tillbook.plans.orders import summarize_orders
from tillbook.plans.upload_overlaps import order_versions
from tillbook.queries.uploads import upload_workbooks
from tillbook.sinks.store import Store
from tillbook.sources.schemas import EXPORT_SCHEMA, UPLOAD_SCHEMA


def test_resumed_backfill_builds_only_uncommitted_months(
    spark, tmp_path, failing_commit
):
    rows = [
        make_order("a", order_date="2020-01-31"),
        make_order("b", order_date="2020-03-01", journal="BEC"),
    ]
    export_path = write_export(tmp_path / "e", add_row_ids(rows))
    job_args = (spark, export_path, tmp_path / "s", "2020-01", "2020-03")
    failing_commit(skip=2)
    with pytest.raises(InterruptedError):
        backfill_months(*job_args, months_per_commit=1)
    assert read_months(spark, tmp_path / "s").count() == 31

    assert backfill_months(*job_args) == ["2020-02", "2020-03"]
    assert backfill_months(*job_args) == []
    stored_df = read_months(spark, tmp_path / "s")
    assert stored_df.count() == 31 + 29 + 31
    assert collect_sorted_rows(
        stored_df.filter("cash_p + app_total > 0"), "year_month", "cash_p", "app_sales"
    ) == [
        ("2020-01", 5, {"BEC": 0}),
        ("2020-03", 0, {"BEC": 5}),
    ]

    unaffected_files = read_months(
        spark, tmp_path / "s", ["2020-02", "2020-03"]
    ).inputFiles()
    corrected_path = write_export(
        tmp_path / "f", add_row_ids([make_order("a", "8", order_date="2020-01-31")])
    )
    backfill_months(
        spark, corrected_path, tmp_path / "s", "2020-01", "2020-01", rebuild=True
    )
    rebuilt_df = read_months(spark, tmp_path / "s")
    assert rebuilt_df.agg(F.sum("cash_p"), count("*")).first() == (8, 91)
    assert set(unaffected_files) < set(rebuilt_df.inputFiles())


def test_totals_forward_fill_across_runs_without_double_counting(
    spark, tmp_path, failing_commit
):
    rows = add_row_ids(
        [
            make_order("a", "1"),
            make_order("dropped", None, pos_name="South"),
            make_line("2"),
            make_line("oops"),
            make_order("late", "4", order_date="2021-06-30", pos_name=None),
        ]
    )

    def run_update(row_count):
        return collect_sorted_rows(
            update_totals(make_df(spark, rows[:row_count], EXPORT_SCHEMA), tmp_path)
        )

    assert run_update(1) == [("North", "2021-07")]
    assert run_update(2) == []
    failing_commit()
    with pytest.raises(InterruptedError):
        run_update(5)
    assert run_update(5) == [("North", "2021-06"), ("North", "2021-07")]
    assert run_update(5) == []
    assert collect_sorted_rows(
        read_totals(spark, tmp_path), "date", "branch", "line_count", "total"
    ) == [
        (dt.date(2021, 6, 30), "North", 1, 4),
        (dt.date(2021, 7, 1), "North", 2, 3),
    ]
    assert collect_sorted_rows(Store(spark, tmp_path).read(QUARANTINE), "row_id") == [
        (4,)
    ]


def make_upload(upload_id, month, rows):
    return (
        upload_id,
        dt.datetime(2021, month, 1),
        "f.csv",
        "JUL",
        "2021",
        to_csv(rows),
    )


def test_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, failing_commit
):
    oldest_upload = make_upload(3, 6, [make_order("a", "1"), make_order("kept", "2")])
    middle_upload = make_upload(
        2, 7, [make_line(), make_order("a", "3"), make_line("4"), make_order("b", "5")]
    )
    latest_upload = make_upload(
        1, 8, [make_order("a", "6"), make_line("6"), make_order("a", "7")]
    )

    def merge_upload(upload):
        uploads.merge_uploads(make_df(spark, [upload], UPLOAD_SCHEMA), tmp_path)

    def collect_merged_rows():
        merged_df = uploads.read_merged_export(spark, tmp_path)
        return collect_sorted_rows(merged_df, "external_id", "line_no", "subtotal")

    merge_upload(middle_upload)
    failing_commit()
    with pytest.raises(InterruptedError):
        merge_upload(latest_upload)
    assert collect_merged_rows() == [("a", 1, "3"), ("a", 2, "4"), ("b", 1, "5")]
    for upload in (latest_upload, oldest_upload, latest_upload):
        merge_upload(upload)
    assert collect_merged_rows() == [("a", 1, "7"), ("b", 1, "5"), ("kept", 1, "2")]


def test_small_merge_reads_only_merged_uploads_table(spark, tmp_path, opened):
    prior_uploads = [
        make_upload(n, n, [make_order(f"{n}-{i}") for i in range(20)])
        for n in range(1, 12)
    ]
    uploads.merge_uploads(make_df(spark, prior_uploads, UPLOAD_SCHEMA), tmp_path)
    uploads.merge_uploads(
        make_df(spark, [make_upload(12, 12, [make_order("1-0")])], UPLOAD_SCHEMA),
        tmp_path,
    )
    assert [table for table, _ in opened] == [uploads.MERGED_UPLOADS]
    assert uploads.read_merged_export(spark, tmp_path).count() == 11 * 20


def test_upload_with_null_timestamp_is_merged_once_as_oldest(spark, tmp_path):
    null_timestamp_upload = (
        2,
        None,
        *make_upload(2, 8, [make_order("a", "1"), make_order("b", "2")])[2:],
    )
    for batch in (
        [null_timestamp_upload],
        [null_timestamp_upload, make_upload(1, 8, [make_order("a", "3")])],
    ):
        uploads.merge_uploads(make_df(spark, batch, UPLOAD_SCHEMA), tmp_path)
    merged_df = uploads.read_merged_export(spark, tmp_path)
    assert collect_sorted_rows(merged_df, "external_id", "subtotal") == [
        ("a", "3"),
        ("b", "2"),
    ]
    assert Store(spark, tmp_path).read(uploads.MERGED_EXPORT).count() == 3


def test_merged_export_depends_only_on_stored_versions(spark, tmp_path):
    batch_df = make_df(
        spark,
        [make_upload(n, n, [make_order("a", str(n))]) for n in (1, 2)],
        UPLOAD_SCHEMA,
    )
    store = Store(spark, tmp_path)
    store.append(uploads.MERGED_EXPORT, order_versions(batch_df))
    store.commit()
    assert collect_sorted_rows(
        uploads.read_merged_export(spark, tmp_path), "subtotal"
    ) == [("2",)]
    uploads.merge_uploads(batch_df, tmp_path)
    assert collect_sorted_rows(
        uploads.read_merged_export(spark, tmp_path), "subtotal"
    ) == [("2",)]


def test_rejected_uploads_are_quarantined_with_their_bad_records(spark, tmp_path):
    batch = [
        make_upload(1, 8, [make_order("a", salesperson=None), make_order("b")]),
        make_upload(
            2,
            8,
            [
                make_order("a", salesperson=None),
                make_line("x"),
                make_order("b"),
                make_line("y"),
            ],
        ),
        make_upload(3, 8, []),
    ]
    validation_df = uploads.validate_uploads(
        make_df(spark, batch, UPLOAD_SCHEMA), tmp_path
    )
    assert collect_sorted_rows(validation_df, "upload_id", "rejected_count") == [
        (1, 1),
        (2, 3),
        (3, 0),
    ]
    quarantined_df = Store(spark, tmp_path).read(QUARANTINE)
    assert collect_sorted_rows(
        quarantined_df, "upload_id", "verdict", "bad_records"
    ) == [
        (2, "bad_rows", [2, 4]),
        (3, "no_lines", []),
    ]


def test_each_accepted_upload_gets_an_archive_with_its_own_app_columns(spark, tmp_path):
    june_order = make_order(
        "b", "2", journal="Jebly", order_date="2021-06-30", pos_name="A/B"
    )
    batch = [
        make_upload(1, 8, [make_order("a", journal="BEC"), june_order]),
        make_upload(2, 8, [make_order("a")]),
    ]
    batch += [make_upload(3, 8, [])]
    data_dir = write_tables(tmp_path / "data", export_uploads=batch)
    workbooks_df = upload_workbooks(spark, data_dir, store_dir=str(tmp_path))
    archives_df = Store(spark, tmp_path).read(uploads.ARCHIVES)
    cells_by_workbook = {}
    for upload_id, filenames, content in collect_sorted_rows(archives_df):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            assert archive.namelist() == filenames
            for filename in filenames:
                cells = read_cells(archive.read(filename))
                cells_by_workbook[upload_id, filename] = [
                    cells.get(address) for address in ("D4", "Z3", "AA3", "AA4", "AB3")
                ]
    assert cells_by_workbook == {
        (1, "DSR_A%2FB.xlsx"): [0, "Jebly", "BEC", 0, "Total"],
        (1, "DSR_North.xlsx"): [0, "Jebly", "BEC", 5, "Total"],
        (2, "DSR_North.xlsx"): [5, "Total", None, None, None],
    }
    assert collect_sorted_rows(workbooks_df) == sorted(cells_by_workbook)


def test_upload_sales_are_pruned_by_upload_id_and_overwritten_on_rerun(spark, tmp_path):
    def store_sales(*batch):
        uploads.store_upload_sales(make_df(spark, batch, UPLOAD_SCHEMA), tmp_path)

    other_partition_upload_id = 50_000
    store_sales(
        make_upload(1, 8, [make_order("a")]),
        make_upload(2, 8, []),
        make_upload(other_partition_upload_id, 8, [make_order("a", journal="BEC")]),
    )
    store_sales(make_upload(1, 8, []), make_upload(2, 8, [make_order("a", "7")]))
    stored_df = uploads.read_upload_sales(spark, tmp_path)
    assert collect_sorted_rows(
        stored_df.filter("day(date) = 1"), "upload_id", "cash_p", "app_sales"
    ) == [
        (2, 7, {}),
        (other_partition_upload_id, 0, {"BEC": 5}),
    ]
    single_upload_df = uploads.read_upload_sales(
        spark, tmp_path, other_partition_upload_id
    )
    assert single_upload_df.count() == 31 and set(single_upload_df.inputFiles()) < set(
        stored_df.inputFiles()
    )
    assert collect_sorted_rows(
        Store(spark, tmp_path).read(QUARANTINE), "upload_id"
    ) == [(1,)]


def test_stored_lines_are_pruned_by_month_and_feed_downstream_plans(spark, tmp_path):
    rows = [
        make_order("a"),
        make_line("x"),
        make_order("b", "7", order_date="2021-08-01", journal="Jebly"),
    ]
    warehouse.store_lines(
        spark, write_export(tmp_path / "e", add_row_ids(rows)), tmp_path
    )
    august_df = warehouse.read_lines(spark, tmp_path, ["2021-08"])
    assert all("2021-08" in file for file in august_df.inputFiles())
    assert collect_sorted_rows(
        trends.payment_mix(august_df), "payment_type", "sales"
    ) == [("Jebly", 7)]
    assert collect_sorted_rows(
        Store(spark, tmp_path).read(QUARANTINE), "row_id", "subtotal"
    ) == [(2, "x")]

    pivots = totals.channel_pivots(warehouse.read_lines(spark, tmp_path))
    payment_columns = {
        channel: pivot_df.columns[3:-4] for channel, pivot_df in pivots.items()
    }
    assert payment_columns == {"product": ["cash"], "grooming": [], "app": ["jebly"]}


def test_large_orders_spanning_row_id_blocks_are_stored_sorted_and_fully_summarized(
    spark, tmp_path
):
    rows = add_row_ids(
        [
            make_line(),
            make_order("huge", None),
            *[make_line("1")] * 9000,
            make_line("x"),
            make_line(None),
        ]
    )
    rows += add_row_ids([make_line("1"), make_order("bare", None)], start=2**40)
    warehouse.store_orders(spark, write_export(tmp_path / "e", rows[::-1]), tmp_path)
    stored_df = warehouse.read_orders(spark, tmp_path)
    first_block = (
        stored_df.filter(f"row_id < {2**40}").select("order_row", "row_id").collect()
    )
    assert first_block == [(2, row_id) for row_id in range(2, 9003)]
    assert collect_sorted_rows(
        summarize_orders(stored_df), "external_id", "line_count", "amount"
    ) == [
        ("bare", 0, 0),
        ("huge", 9001, 9001),
    ]
