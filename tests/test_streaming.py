"""Tests for streaming jobs with late, duplicate and out-of-order data, and mid-batch failures."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    to_csv,
    write_stream_file,
    make_df,
    make_line,
    add_row_ids,
    make_order,
    collect_sorted_rows,
)
from tillbook.errors import TillbookError
from tillbook.jobs.quarantine import QUARANTINE
from tillbook.jobs.uploads import read_upload_sales
from tillbook.sinks.store import Store
from tillbook.sources.schemas import (
    EXPORT_SCHEMA,
    PAYMENT_SCHEMA,
    TARGET_SCHEMA,
    UPLOAD_SCHEMA,
)
from tillbook.streaming import alerts, intake, order_payments, sales, sessions, takings


def parse_timestamp(text):
    return dt.datetime.fromisoformat(f"2021-{text}")


def make_payment(payment_id, paid_at, amount="1", received_at=None, external_id="a"):
    timestamps = (parse_timestamp(paid_at), parse_timestamp(received_at or paid_at))
    return (
        payment_id,
        external_id,
        "North 1",
        "Cash",
        amount and Decimal(amount),
        *timestamps,
    )


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def store_dir(tmp_path):
    return tmp_path / "store"


@pytest.fixture
def crash_and_resume(failing_commit):
    """Return a helper that fails a query just before or after its store commit, then restarts it."""

    def fail_and_restart(start_query, after_writing):
        failing_commit(after_writing=after_writing)
        with pytest.raises(StreamingQueryException, match="the job was stopped"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def test_sales_stream_forward_fills_across_batches(
    spark, inbox, store_dir, crash_and_resume, caplog
):
    start_query = partial(sales.start_branch_day_sales, spark, inbox, store_dir)
    rows = add_row_ids(
        [
            make_order("a", "1"),
            make_line("bad"),
            make_line("2"),
            make_line("4", journal="BEC"),
        ]
    )
    write_stream_file(inbox, rows[:2], EXPORT_SCHEMA)
    crash_and_resume(start_query, after_writing=True)
    assert collect_sorted_rows(
        sales.read_branch_day_sales(spark, store_dir), "total"
    ) == [(1,)]
    write_stream_file(inbox, [*rows[2:], rows[0]], EXPORT_SCHEMA)
    crash_and_resume(start_query, after_writing=False)
    result_df = sales.read_branch_day_sales(spark, store_dir)
    assert collect_sorted_rows(result_df, "branch", "channel", "total") == [
        ("North", "app", 4),
        ("North", "product", 3),
    ]
    assert collect_sorted_rows(Store(spark, store_dir).read(QUARANTINE), "row_id") == [
        (2,)
    ]
    assert collect_sorted_rows(
        Store(spark, store_dir).read(sales.OUT_OF_SEQUENCE), "row_id"
    ) == [(1,)]
    assert Store(spark, store_dir).progress["uncounted_rows"] == 1
    assert "1 rows were not counted" in caplog.text


def test_intake_ingests_each_upload_exactly_once(
    spark, inbox, store_dir, crash_and_resume
):
    start_query = partial(intake.start_upload_intake, spark, inbox, store_dir)
    csv_text = to_csv(
        [make_order("a"), make_order("b", pos_name="South", order_date="2021-06-01")]
    )
    valid_upload, invalid_upload = (
        (n, parse_timestamp("08-01"), "f", "JUL", "2021", content)
        for n, content in enumerate([csv_text, "junk"])
    )
    write_stream_file(inbox, [valid_upload], UPLOAD_SCHEMA)
    crash_and_resume(start_query, after_writing=True)
    write_stream_file(inbox, [invalid_upload, valid_upload], UPLOAD_SCHEMA)
    start_query().awaitTermination()
    assert collect_sorted_rows(intake.read_ledger(spark, store_dir)) == [
        (0, "accepted", "2021-07", 2, 5),
        (1, "unreadable", "2021-07", None, None),
    ]
    assert read_upload_sales(spark, store_dir).count() == 2 * 31
    assert collect_sorted_rows(Store(spark, store_dir).read(QUARANTINE), "fault") == [
        ("missing_heading",)
    ]


def test_takings_include_late_payments_and_drop_duplicates(
    spark, inbox, store_dir, crash_and_resume
):
    start_query = partial(takings.start_hourly_takings, spark, inbox, store_dir)
    on_time_payment = make_payment(1, "03-28 02:30", received_at="03-29 02:30")
    late_payment = make_payment(2, "03-28 02:59", "2", received_at="03-29 02:59:01")
    write_stream_file(
        inbox, [on_time_payment, make_payment(3, "12-01 09:00")], PAYMENT_SCHEMA
    )
    crash_and_resume(start_query, after_writing=True)
    write_stream_file(
        inbox, [late_payment, on_time_payment, late_payment], PAYMENT_SCHEMA
    )
    crash_and_resume(start_query, after_writing=False)
    assert collect_sorted_rows(takings.read_hourly_takings(spark, store_dir)) == [
        ("North", "Cash", parse_timestamp("03-28 02:00"), 2, 1, 3),
        ("North", "Cash", parse_timestamp("12-01 09:00"), 1, 0, 1),
    ]


def test_late_payment_merges_sessions_across_month_boundary(
    spark, inbox, store_dir, crash_and_resume
):
    start_query = partial(sessions.start_till_sessions, spark, inbox, store_dir)
    write_stream_file(
        inbox,
        [make_payment(1, "07-31 23:20"), make_payment(2, "08-01 00:20")],
        PAYMENT_SCHEMA,
    )
    start_query().awaitTermination()
    assert sessions.read_till_sessions(spark, store_dir).count() == 2
    write_stream_file(
        inbox,
        [make_payment(3, "07-31 23:50", None), make_payment(1, "07-31 23:20")],
        PAYMENT_SCHEMA,
    )
    crash_and_resume(start_query, after_writing=True)
    assert collect_sorted_rows(sessions.read_till_sessions(spark, store_dir)) == [
        (
            "North 1",
            parse_timestamp("07-31 23:20"),
            parse_timestamp("08-01 00:20"),
            3,
            2,
        )
    ]


def test_orders_join_payments_across_batches(
    spark, tmp_path, inbox, store_dir, crash_and_resume
):
    orders_dir = tmp_path / "orders"
    start_query = partial(
        order_payments.start_order_payments, spark, orders_dir, inbox, store_dir
    )
    rows = add_row_ids(
        [
            make_order("a"),
            make_order("a", order_date="2021-07-01 11:00:00"),
            make_order("unpaid"),
        ]
    )
    write_stream_file(orders_dir, rows[:1], EXPORT_SCHEMA)
    write_stream_file(inbox, [make_payment(1, "07-02 10:00")], PAYMENT_SCHEMA)
    start_query().awaitTermination()
    write_stream_file(orders_dir, rows[1:], EXPORT_SCHEMA)
    new_payments = [
        make_payment(2, "07-01 10:00", "2"),
        make_payment(3, "07-02 10:00:00.000001", "4"),
    ]
    write_stream_file(
        inbox, [*new_payments, make_payment(1, "07-02 10:00")], PAYMENT_SCHEMA
    )
    crash_and_resume(start_query, after_writing=True)
    result_df = order_payments.read_order_payments(spark, store_dir)
    assert collect_sorted_rows(
        result_df, "row_id", "payment_count", "paid", "first_paid_at"
    ) == [
        (1, 2, 3, parse_timestamp("07-01 10:00")),
        (2, 2, 5, parse_timestamp("07-02 10:00")),
        (3, 0, 0, None),
    ]


def test_payments_are_deduplicated_without_stateful_operators(
    spark, tmp_path, inbox, store_dir
):
    orders_dir = tmp_path / "orders"
    rows = add_row_ids([make_order("a"), make_order("b")])
    payments = [make_payment(1, "07-01 12:00"), make_payment(2, "07-01 12:00", None)]
    payments += [make_payment(3, "07-01 12:00", "4", external_id="b")]
    for row in rows:
        write_stream_file(orders_dir, [row], EXPORT_SCHEMA)
        write_stream_file(inbox, payments * 2, PAYMENT_SCHEMA)
        query = order_payments.start_order_payments(spark, orders_dir, inbox, store_dir)
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    result_df = order_payments.read_order_payments(spark, store_dir)
    assert collect_sorted_rows(result_df, "row_id", "payment_count", "paid") == [
        (1, 2, 1),
        (2, 1, 4),
    ]


def test_skewed_and_unskewed_join_keys_match_consistently(
    spark, tmp_path, inbox, store_dir
):
    orders_dir = tmp_path / "orders"
    start_time = parse_timestamp("03-26 02:30")
    one_day = dt.timedelta(days=1)
    order_events = [
        (key, start_time + one_day * n / 8)
        for n in range(100)
        for key in ("busy", f"o{n // 10}")
    ]
    rows = add_row_ids(
        [
            make_order(key, order_date=str(order_time))
            for key, order_time in order_events
        ]
    )
    payments = [
        (n, key, "North 1", "Cash", Decimal(n), paid_at, paid_at)
        for n, (key, paid_at) in enumerate(order_events)
    ]
    for order_batch, payment_batch in (
        (rows[:110], payments[90:]),
        (rows[110:], payments[:100]),
    ):
        write_stream_file(orders_dir, order_batch, EXPORT_SCHEMA)
        write_stream_file(inbox, payment_batch, PAYMENT_SCHEMA)
        order_payments.start_order_payments(
            spark, orders_dir, inbox, store_dir
        ).awaitTermination()
    expected = []
    for row_id, (key, order_time) in enumerate(order_events, 1):
        amounts = [
            n
            for n, (payment_key, paid_at) in enumerate(order_events)
            if payment_key == key and order_time <= paid_at <= order_time + one_day
        ]
        expected.append((row_id, len(amounts), sum(amounts), order_time))
    result_df = order_payments.read_order_payments(spark, store_dir)
    assert (
        collect_sorted_rows(
            result_df, "row_id", "payment_count", "paid", "first_paid_at"
        )
        == expected
    )


def test_rejects_stored_events_without_payment_ids(spark, inbox, store_dir):
    store = Store(spark, store_dir)
    store.append(
        order_payments.EVENTS_TABLE, make_df(spark, [("a",)], "external_id string")
    )
    store.commit()
    with pytest.raises(TillbookError, match="no payment ids"):
        order_payments.start_order_payments(spark, inbox, inbox, store_dir)


def test_new_day_reads_only_latest_partitions_of_two_year_history(
    spark, tmp_path, inbox, opened
):
    def make_backdated_payment(days_ago):
        paid_at = parse_timestamp("12-22 12:00") - dt.timedelta(days_ago)
        return (days_ago, "a", "North 1", "Cash", Decimal(1), paid_at, paid_at)

    orders_dir = tmp_path / "orders"
    write_stream_file(orders_dir, add_row_ids([make_order("a")]), EXPORT_SCHEMA)
    for day_offsets in (range(1, 730, 20), [0]):
        opened.clear()
        write_stream_file(
            inbox, map(make_backdated_payment, day_offsets), PAYMENT_SCHEMA
        )
        sessions.start_till_sessions(spark, inbox, tmp_path / "s").awaitTermination()
        order_payments.start_order_payments(
            spark, orders_dir, inbox, tmp_path / "o"
        ).awaitTermination()
    assert {(table, partition[:10]) for table, partition in opened} == {
        (sessions.TILL_SESSIONS_TABLE, "2021-12"),
        (order_payments.EVENTS_TABLE, "2021-12-20"),
    }


def test_alert_is_emitted_once_in_the_batch_that_reaches_the_target(
    spark, inbox, store_dir, crash_and_resume
):
    targets_df = make_df(
        spark,
        [(1, "North", "JUL", "2021", "app", "10", parse_timestamp("06-01"))],
        TARGET_SCHEMA,
    )
    start_query = partial(
        alerts.start_target_alerts, spark, inbox, targets_df, store_dir
    )

    def collect_alerts():
        return collect_sorted_rows(
            alerts.read_target_alerts(spark, store_dir), "payment_id", "takings"
        )

    write_stream_file(inbox, [make_payment(9, "07-01", "6")], PAYMENT_SCHEMA)
    start_query().awaitTermination()
    assert collect_alerts() == []
    write_stream_file(
        inbox,
        [make_payment(2, "07-02", "-5"), make_payment(1, "07-02", "4")],
        PAYMENT_SCHEMA,
    )
    crash_and_resume(start_query, after_writing=True)
    assert collect_alerts() == [(1, 10)]
    write_stream_file(inbox, [make_payment(3, "07-03", "50")], PAYMENT_SCHEMA)
    query = start_query(interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_alerts() == [(1, 10)]
