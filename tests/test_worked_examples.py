"""Edge-case tests for queries, using small synthetic inputs and hand-computed expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import (
    to_csv,
    make_line,
    add_row_ids,
    make_order,
    collect_sorted_rows,
    write_tables,
)
from tillbook.queries import (
    audits,
    customers,
    monthly,
    performance,
    products,
    report_steps,
    uploads,
)

GROOMING = {"product_category": "Grooming Service"}


def july_date(day):
    return dt.date(2021, 7, 1) + dt.timedelta(day - 1)


def make_sale(day, subtotal="5", **fields):
    """Build a single-line order. ``day`` is a date or a day number, where 1 is 2021-07-01."""
    date = july_date(day) if isinstance(day, int) else day
    return make_order(
        f"{date} {subtotal} {fields}", subtotal, order_date=str(date), **fields
    )


def make_payment(payment_id, external_id, amount, journal="Cash"):
    timestamp = dt.datetime(2021, 7, 1, 23, 59, 59)
    return (
        payment_id,
        external_id,
        "North 2",
        journal,
        amount and Decimal(amount),
        timestamp,
        timestamp,
    )


def make_target(target_id, amount_text, channel="product", entered_day=1):
    return (
        target_id,
        "North",
        "JUL",
        "2021",
        channel,
        amount_text,
        dt.datetime(2021, 6, entered_day),
    )


def make_upload(upload_id, day, content, month="JUL"):
    return (upload_id, dt.datetime(2021, 8, day), "f.csv", month, "2021", content)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, export_rows=(), parameters=None, **tables):
        data_dir = write_tables(tmp_path, pos_export=add_row_ids(export_rows), **tables)
        return query(spark, data_dir, **(parameters or {}))

    return run_query


def test_refund_matches_latest_prior_purchase_and_null_keys_never_match(run):
    export_rows = [
        make_sale(9, quantity="-0.5"),
        make_sale(9),
        make_sale(3),
        make_sale(3, "6"),
        make_sale(1, customer=None),
        make_sale(2, customer=None, quantity="-1"),
        make_sale(9, product_name="treats", quantity="-1"),
    ]
    assert collect_sorted_rows(run(audits.refund_matching, export_rows)) == [
        (1, "Customer A", "Treats", july_date(9), 4, july_date(3), 6),
        (6, None, "Treats", july_date(2), None, None, None),
        (7, "Customer A", "treats", july_date(9), None, None, None),
    ]


def test_corrected_list_price_applies_from_effective_date_until_null_price(run):
    prices = [
        (1, "Treats", july_date(2), Decimal(50)),
        (2, "Treats", july_date(2), Decimal(5)),
    ]
    prices += [(3, "Treats", july_date(4), None)]
    export_rows = [
        make_sale(1, "4"),
        make_sale(2, "4", quantity="2.9"),
        make_sale(2),
        make_sale(3, "5.001"),
        make_sale(4, "4"),
    ]
    result_df = run(
        audits.price_overrides,
        [*export_rows, make_sale(3, "-1")],
        product_prices=prices,
    )
    assert collect_sorted_rows(result_df, "row_id", "list_price", "forgone") == [
        (2, 5, 2),
        (4, 5, -0.001),
    ]


def test_payment_gap_is_reported_above_half_cent_tolerance(run):
    export_rows = [
        make_order(external_id) for external_id in ("close", "short", "unpaid")
    ]
    export_rows += [
        make_order("void", status="Cancelled"),
        make_order("stated", order_total="9"),
    ]
    payments = [
        make_payment(1, "close", "4.995"),
        make_payment(2, "short", "4.994"),
        make_payment(3, "unpaid", None),
    ]
    payments += [
        make_payment(4, "void", "5"),
        *[make_payment(5, "stated", "9")] * 2,
        make_payment(6, "stray", "1"),
    ]
    assert collect_sorted_rows(
        run(audits.order_payment_gaps, export_rows, till_payments=payments)
    ) == [
        ("short", "underpaid", 5, 4.994, 1),
        ("stray", "no_order", None, 1, 1),
        ("unpaid", "unpaid", 5, 0, 0),
        ("void", "overpaid", 0, 5, 1),
    ]


def test_reconciliation_keeps_unmatched_rows_from_both_sides_and_deduplicates_payments(
    run,
):
    payments = [
        *[make_payment(1, "a", "5")] * 2,
        make_payment(2, "b", "2", "BEC"),
        make_payment(3, "c", "9", None),
    ]
    export_rows = [make_sale(1), make_sale(1, "3", journal="Card")]
    assert collect_sorted_rows(
        run(audits.payment_reconciliation, export_rows, till_payments=payments)
    ) == [
        ("North", july_date(1), "BEC", 0, 2, 2),
        ("North", july_date(1), "Card", 3, 0, -3),
        ("North", july_date(1), "Cash", 5, 5, 0),
    ]


OVERCOUNTED = [
    make_order("twice", "1", status="Cancelled"),
    make_order("twice", "2"),
    make_order("void", "4", status="Cancelled"),
    make_order(
        "headless", None, pos_name="South", order_date="2021-07-02", salesperson=None
    ),
    make_line("8"),
    make_order("sparse", "16", pos_name=None, status=None),
]


def test_only_lines_that_conflict_with_their_order_header_are_misbooked(run):
    assert collect_sorted_rows(run(audits.misbooked_lines, OVERCOUNTED)) == [
        (5, 4, "North", "South", july_date(1), july_date(2), "Clerk 1", None, 8)
    ]


def test_duplicate_order_is_not_also_counted_as_cancelled(run):
    actual = collect_sorted_rows(run(audits.overcounted_sales, OVERCOUNTED))
    assert actual == [("North", "2021-07", 31, 1, 4, 26)]


def test_corrected_report_drops_overcounted_and_reassigns_misbooked_lines(run):
    daily_rows = collect_sorted_rows(
        run(audits.corrected_sales_report, OVERCOUNTED), "branch", "date", "cash_p"
    )
    assert len(daily_rows) == 2 * 31
    assert [row for row in daily_rows if row[2]] == [
        ("North", july_date(1), 18),
        ("South", july_date(2), 8),
    ]


def test_abc_class_thresholds_are_exactly_80_and_95_percent(run):
    sales_by_product = {
        "top": "80",
        "next": "15",
        "a": "2.5",
        "Z": "2.5",
        "none": "0",
        "returned": "-3",
    }
    export_rows = [
        make_sale(1, amount, product_name=name)
        for name, amount in sales_by_product.items()
    ]
    result_df = run(products.product_abc_classes, export_rows)
    assert collect_sorted_rows(
        result_df, "cumulative_share", "product_name", "abc_class"
    ) == [
        (0.8, "top", "A"),
        (0.95, "next", "B"),
        (0.975, "Z", "C"),
        (1, "a", "C"),
    ]


def test_growth_requires_positive_sales_in_exact_comparison_month(run):
    sales_by_date = {
        "2020-01-31": "10",
        "2020-11-01": "4",
        "2020-12-01": "-2",
        "2021-01-01": "15",
    }
    actual = collect_sorted_rows(
        run(
            performance.period_growth,
            [make_sale(*sale_args) for sale_args in sales_by_date.items()],
        )
    )
    assert [row[2:] for row in actual] == [
        ("2020-01", 10, None, None, None, None),
        ("2020-11", 4, None, None, None, None),
        ("2020-12", -2, 4, None, -1.5, None),
        ("2021-01", 15, -2, 10, None, 0.5),
    ]


def test_idle_periods_span_at_least_three_days_and_may_be_open_ended(run):
    export_rows = [
        make_sale(27),
        make_sale(30, "0"),
        make_sale(34),
        make_sale(37, pos_name="South"),
    ]
    assert collect_sorted_rows(run(performance.idle_branch_spells, export_rows)) == [
        ("North", july_date(31), july_date(33), 3, False),
        ("North", july_date(35), july_date(37), 3, True),
    ]


def test_outlier_day_requires_eight_samples_and_more_than_five_median_absolute_deviations(
    run,
):
    baseline_amounts = ["9", "9", "10", "10", "11", "11"]
    amounts_by_branch = {
        "North": [*baseline_amounts, "5", "15.001"],
        "South": [*baseline_amounts, "99"],
    }
    export_rows = [
        make_sale(1 + 7 * week, amount, pos_name=branch)
        for branch, amounts in amounts_by_branch.items()
        for week, amount in enumerate(amounts)
    ]
    actual = collect_sorted_rows(run(performance.unusual_branch_days, export_rows))
    assert actual == [("North", july_date(50), 15.001, 10, 1, pytest.approx(5.001))]


TARGETS = [
    make_target(1, "99"),
    make_target(2, "20"),
    make_target(3, "tbd", entered_day=2),
]
TARGETS += [make_target(4, "11", "app"), make_target(5, "0", "grooming")]


def test_attainment_uses_latest_parseable_target(run):
    export_rows = [make_sale(1), make_sale(1, pos_name="South")]
    assert collect_sorted_rows(
        run(performance.target_attainment, export_rows, monthly_targets=TARGETS)
    ) == [
        ("North", "2021-07", "app", 0, 11, 0),
        ("North", "2021-07", "grooming", 0, 0, None),
        ("North", "2021-07", "product", 5, 20, 0.25),
        ("South", "2021-07", "product", 5, None, None),
    ]


def test_pacing_includes_days_without_sales_and_sums_channel_targets(run):
    export_rows = [make_sale(2, "4"), make_sale(31, "1")]
    daily_rows = collect_sorted_rows(
        run(performance.month_to_date_pacing, export_rows, monthly_targets=TARGETS)
    )
    assert len(daily_rows) == 31 and [daily_rows[n][1:] for n in (0, 1, 3, 30)] == [
        (july_date(1), 0, 0, 0, 1),
        (july_date(2), 4, 4, 62, 2),
        (july_date(4), 0, 4, 31, 4),
        (july_date(31), 1, 5, 5, 31),
    ]


def test_cohort_is_month_of_first_order_with_positive_amount(run):
    export_rows = [
        make_sale("2022-01-01", "7"),
        make_sale(31),
        make_sale(2),
        make_sale(1, customer="B"),
    ]
    export_rows += [make_sale(-40, "0"), make_sale(1, customer=None)]
    assert collect_sorted_rows(run(customers.customer_cohorts, export_rows)) == [
        ("2021-07", 0, 2, 2, 1, 15),
        ("2021-07", 6, 2, 1, 0.5, 7),
    ]


def test_customer_is_overdue_after_more_than_twice_the_median_visit_interval(run):
    visit_days_by_customer = {
        "due": [23, 24, 24, 27],
        "overdue": [24, 25, 27],
        "once": [1],
    }
    export_rows = [
        make_sale(f"2021-12-{day:02d}", str(n), customer=name, **GROOMING)
        for name, days in visit_days_by_customer.items()
        for n, day in enumerate(days, 1)
    ]
    export_rows += [
        make_sale("2022-01-01", customer="once", **GROOMING),
        make_sale(1, customer="once"),
    ]
    assert collect_sorted_rows(run(customers.grooming_revisits, export_rows)) == [
        ("due", 3, dt.date(2021, 12, 27), 2, False),
        ("overdue", 3, dt.date(2021, 12, 27), 1.5, True),
    ]


def test_versions_are_ordered_by_upload_time_then_upload_id(run):
    upload_rows = [
        make_upload(3, 1, to_csv([make_order("a", "9"), make_order("a")])),
        make_upload(1, 2, to_csv([make_order("a", "5.000")])),
        make_upload(2, 2, to_csv([make_order("a", status=None), make_line("1")])),
        make_upload(
            4, 3, to_csv([make_order("a", status=None), make_line("1"), make_line("x")])
        ),
    ]
    actual = collect_sorted_rows(
        run(uploads.upload_order_changes, export_uploads=upload_rows)
    )
    assert actual == [("a", 2, 1, "Posted", None, 1, 2, 5, 6)]


def test_duplicate_uploads_require_identical_non_null_content(run):
    upload_rows = [
        make_upload(1, 2, "x"),
        make_upload(2, 1, "x"),
        make_upload(3, 1, "x", "AUG"),
        make_upload(4, 1, "x\n"),
    ]
    upload_rows += [make_upload(5, 1, "", None), make_upload(6, 1, "", None)]
    upload_rows += [make_upload(7, 1, None), make_upload(8, 1, None)]
    actual = collect_sorted_rows(
        run(uploads.duplicate_uploads, export_uploads=upload_rows)
    )
    assert actual == [(1, 2, 3, True), (3, 2, 3, False), (6, 5, 2, True)]


# A grooming line and a delivery line share the same app payment type.
SHARED_APP = [
    make_sale(1, "1"),
    make_sale(1, "2", journal="BEC"),
    make_line("4", **GROOMING),
]
SHARED_APP += [make_sale(1, "8", journal="Wire"), make_sale(2, "16", **GROOMING)]


@pytest.mark.parametrize(
    ("query", "parameters"),
    [
        (report_steps.join_pivot_measures, {}),
        (monthly.pivot_with_totals, {"payment_types": None}),
    ],
)
def test_pivots_have_one_column_per_distinct_payment_type(run, query, parameters):
    pivot_df = run(query, SHARED_APP, parameters)
    assert pivot_df.columns[4:8] == ["bec", "cash", "unmatched", "total"]
    assert collect_sorted_rows(pivot_df, "channel", "date", *pivot_df.columns[4:8]) == [
        ("app", july_date(1), 2, None, 8, 10),
        ("grooming", july_date(1), 4, None, None, 4),
        ("grooming", july_date(2), None, 16, None, 16),
        ("product", july_date(1), None, 1, None, 1),
    ]


def test_channel_joins_preserve_per_channel_payment_columns(run):
    shop_columns = ["cash_p", "total_p", "bec_g", "cash_g", "total_g"]
    assert collect_sorted_rows(
        run(report_steps.join_product_grooming, SHARED_APP), "date", *shop_columns
    ) == [
        (july_date(1), 1, 1, 4, None, 4),
        (july_date(2), None, None, None, 16, 16),
    ]
    app_columns = ["bec_g", "bec_app", "unmatched_app", "total_app"]
    assert collect_sorted_rows(
        run(report_steps.join_shop_app, SHARED_APP), "date", *app_columns
    ) == [
        (july_date(1), 4, 2, 8, 10),
        (july_date(2), None, None, None, None),
    ]


def test_channel_payment_table_is_stored_wide_and_returned_unpivoted(run):
    unpivoted_df = run(monthly.channel_payment_table, SHARED_APP)
    assert unpivoted_df.count() == 2 * (5 + 3 * 4)
    sales_df = unpivoted_df.filter("measure = 'sales' AND day(date) = 1")
    assert collect_sorted_rows(sales_df, "channel", "payment_type", "amount") == [
        *[("app", "", 8), ("app", "BEC", 2)],
        *[("grooming", "BEC", 4), ("grooming", "Cash", 0)],
        ("product", "Cash", 1),
    ]
