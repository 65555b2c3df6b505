"""Model tests for holdout accuracy, data leakage and recovery of synthetic patterns."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.builders import (
    make_df,
    make_line,
    add_row_ids,
    make_order,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import fetch_sql_rows
from tillbook.operators.calendar import Period
from tillbook.plans.categorizer import suggest_categories
from tillbook.plans.customer_models import lapse_risk, segment_customers
from tillbook.plans.forecast import forecast_sales
from tillbook.plans.orders import latest_headers
from tillbook.plans.recommendations import recommend
from tillbook.queries import audits, customers, performance, products
from tillbook.sources.schemas import EXPORT_SCHEMA
from tillbook.sources.tables import Tables

AUTUMN = Period.month_range("2021-10", "2021-12")


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    daily_pdf = performance.branch_sales_forecast(spark, medium_dir).toPandas()
    assert len(daily_pdf) == daily_pdf.branch.nunique() * 31
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() < (
        daily_pdf.baseline - daily_pdf.actual
    ).abs().sum()
    assert daily_pdf.forecast.sum() == pytest.approx(daily_pdf.actual.sum(), rel=0.3)


def test_forecast_learns_seasonality_and_closures_but_ignores_outliers_and_future_data(
    spark,
):
    days = [dt.date(2021, 1, 1) + dt.timedelta(n) for n in range(365)]
    rows = [("open", day, 30 if day.weekday() == 4 else 10) for day in days[:-31]]
    rows += [("open", day, 999) for day in days[-31:]]
    rows += [("open", days[320], 50_000)]
    rows += [("closed", day, 0.001) for day in days[:70]]
    rows += [("refunds", days[333], -5), ("new", days[-1], 1)]
    rows = [(branch, day, Decimal(str(total))) for branch, day, total in rows]
    lines_df = make_df(spark, rows, "branch string, date date, total decimal(15,3)")
    forecasts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            forecast_sales(lines_df, Period.month("2021-12"))
        )
    }
    tuesday = dt.date(2021, 12, 7)
    friday = dt.date(2021, 12, 3)
    assert len(forecasts) == 3 * 31
    assert forecasts["open", friday] == (999, 30, pytest.approx(30, rel=0.05))
    assert forecasts["open", tuesday] == (999, 10, pytest.approx(10, rel=0.05))
    assert forecasts["closed", friday] == (0, 0, 0)
    assert forecasts["refunds", tuesday] == (0, -5, 0)


def test_category_accuracy_on_held_out_products(spark, medium_dir):
    suggestions_df = products.product_category_suggestions(spark, medium_dir)
    is_correct = expr("int(known_category = suggested_category)")
    assert suggestions_df.where("held_out").agg(avg(is_correct)).first()[0] > 0.85


def test_held_out_labels_are_excluded_from_training(spark):
    samples = [("Dog Ball", "All / Toys"), ("Dog Ball", "Food"), ("Dog Ball", "Toys")]
    samples += [("Cat Stew", "Soup"), ("Cat Stew", "Food"), ("Dog Stew", "Food")]
    samples += [("Large Ball", "Secret"), ("?", None)]
    rows = add_row_ids(
        make_line(product_name=name, product_category=label) for name, label in samples
    )
    assert collect_sorted_rows(
        suggest_categories(make_df(spark, rows, EXPORT_SCHEMA))
    ) == [
        ("?", None, False, "Food"),
        ("Cat Stew", "Food", False, "Food"),
        ("Dog Ball", "Toys", False, "Toys"),
        ("Dog Stew", "Food", False, "Food"),
        ("Large Ball", "Secret", True, "Toys"),
    ]
    untrained_df = suggest_categories(make_df(spark, rows[-2:], EXPORT_SCHEMA))
    assert collect_sorted_rows(untrained_df, "suggested_category") == [(None,), (None,)]


def test_lapse_risk_ranks_lapsed_customers_higher_without_data_leakage(
    spark, medium_dir
):
    scores_pdf = customers.customer_lapse_risk(spark, medium_dir).toPandas()
    lapsed_risk, retained_risk = (
        scores_pdf.risk[scores_pdf.lapsed == flag].to_numpy() for flag in (True, False)
    )
    assert np.sign(lapsed_risk[:, None] - retained_risk).mean() / 2 + 0.5 > 0.85
    orders_df = latest_headers(Tables(spark, medium_dir).export(), "customer", "date")
    history_only_scores_df = lapse_risk(
        orders_df.where(col("date") < AUTUMN.first), AUTUMN
    )
    assert dict(
        collect_sorted_rows(history_only_scores_df, "customer", "risk")
    ) == dict(zip(scores_pdf.customer, scores_pdf.risk))


def test_lapse_risk_without_training_history(spark):
    visits = [
        ("once", 9, 30),
        *(("often", 9, day) for day in range(1, 9)),
        ("often", 12, 31),
    ]
    rows = [
        (name, dt.date(2021, month, day))
        for name, month, day in [*visits, ("new", 10, 1)]
    ]
    frequent, one_time = collect_sorted_rows(
        lapse_risk(make_df(spark, rows, "customer string, date date"), AUTUMN)
    )
    assert frequent[:3] == ("often", 8, False) and one_time[:3] == ("once", 1, True)
    assert 0 < frequent[3] < one_time[3] < 1


def test_segments_form_compact_clusters(spark, medium_dir):
    features_sql = """-- uses: export_source, shop_orders
        SELECT customer, count(DISTINCT order_row),
            count(*) FILTER (product_category = 'Grooming Service') / count(*),
            count(*) FILTER (discount_pct > 0) / count(*)
        FROM shop_orders JOIN order_lines USING (order_row)
        WHERE is_latest AND customer IS NOT NULL GROUP BY customer"""
    actual = collect_sorted_rows(customers.customer_segments(spark, medium_dir))
    assert [row[:4] for row in actual] == sorted(
        fetch_sql_rows(features_sql, medium_dir)
    )
    features = np.array([(np.log(row[1]), row[2], row[3]) for row in actual])
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[4] - 1 for row in actual])
    centroids = np.array([features[labels == index].mean(0) for index in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() > 0.98
    assert ((features - centroids[labels]) ** 2).sum() < 0.4 * (features**2).sum()


@pytest.mark.parametrize(
    ("orders", "segments"), [([], []), ([3, 3], [1, 1]), ([1, 1, 9], [1, 1, 2])]
)
def test_segmentation_handles_fewer_points_than_clusters(spark, orders, segments):
    schema = "order_count bigint, grooming_share double, discounted_share double"
    features_df = make_df(spark, [(count, 0.1, 0.0) for count in orders], schema)
    assert [
        row[-1] for row in collect_sorted_rows(segment_customers(features_df))
    ] == segments


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_dir
):
    purchases_sql = """-- uses: export_source, shop_orders
        SELECT DISTINCT customer, product_name, date >= DATE '2021-10-01'
        FROM customer_orders JOIN order_lines USING (order_row)
        WHERE subtotal > 0 AND product_name IS NOT NULL"""
    purchases = set(fetch_sql_rows(purchases_sql, medium_dir))
    buyers = {}
    for customer, product, is_held_out in purchases:
        if not is_held_out:
            buyers.setdefault(product, set()).add(customer)
    training_customers = set().union(*buyers.values())
    best_sellers = sorted(buyers, key=lambda product: (-len(buyers[product]), product))
    baseline_hits = sum(
        (customer, product, True) in purchases
        for customer in training_customers
        for product in [p for p in best_sellers if customer not in buyers[p]][:5]
    )
    actual = collect_sorted_rows(customers.product_recommendations(spark, medium_dir))
    assert [row[:2] for row in actual] == [
        (c, n) for c in sorted(training_customers) for n in range(1, 6)
    ]
    for customer, _, product, bought_later in actual:
        assert customer not in buyers[product]
        assert bought_later == ((customer, product, True) in purchases)
    assert sum(row[3] for row in actual) > 1.5 * baseline_hits


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark):
    rows = [("all", f"p{n}", True, False) for n in range(7)]
    rows += [("most", f"p{n}", n > 1, n == 0) for n in range(7)]
    rows += [("wordless", "?", True, False), ("all", "?", True, False)]
    rows += [("new", "later", False, True)]
    schema = "customer string, product_name string, bought_before boolean, bought_later boolean"
    assert collect_sorted_rows(recommend(make_df(spark, rows, schema))) == [
        *[("most", 1, "?", False), ("most", 2, "p0", True), ("most", 3, "p1", False)],
        *[("wordless", n - 1, f"p{n}", False) for n in range(2, 7)],
    ]


def test_identity_resolution_links_misspellings_but_not_distinct_customers(
    spark, tmp_path
):
    # Synthetic customers: name as entered, branch, order count, expected canonical name and match type.
    cases = [
        ("Élara Vikmont", "North", 9, "Élara Vikmont", "same"),
        ("ELARA  VIKMONT ", "South", 1, "Élara Vikmont", "formatting"),
        ("Élara Vimont", "North", 3, "Élara Vikmont", "typo"),
        ("Élara Vimnot", "North", 1, "Élara Vikmont", "typo"),
        ("Élara Vikmond", "North", 6, "Élara Vikmond", "same"),
        ("Clara Vikmont", "West", 1, "Clara Vikmont", "same"),
        ("Member 1207", "North", 9, "Member 1207", "same"),
        ("Member 1208", "North", 1, "Member 1208", "same"),
        ("Al Wu", "North", 9, "Al Wu", "same"),
        ("Al Wo", "North", 1, "Al Wu", "typo"),
        ("Membr 1207", "North", 1, "Member 1207", "typo"),
        ("Long " * 50 + "Name", "North", 2, "Long " * 50 + "Name", "same"),
        ("Long " * 50 + "Nmae", "North", 1, "Long " * 50 + "Name", "typo"),
        *(
            (n, "North", 1, n, "same")
            for n in ("Maria Lopez", "Mario Lopez", "Dario Lopez")
        ),
        ("No Branch", None, 1, "No Branch", "same"),
    ]
    rows = add_row_ids(
        make_order(f"{name} {n}", customer=name, pos_name=branch)
        for name, branch, count, *_ in cases
        for n in range(count)
    )
    data_dir = write_tables(tmp_path, pos_export=rows)
    resolved = collect_sorted_rows(
        customers.customer_identity_resolution(spark, data_dir)
    )
    assert resolved == sorted(
        (name, canonical, match_type, count)
        for name, _, count, canonical, match_type in cases
    )


def test_misuse_is_scored_relative_to_branch_peers(spark, tmp_path):
    def make_orders(salesperson, pos_name, flagged_count, **overrides):
        base_fields = {"salesperson": salesperson, "pos_name": pos_name}
        return [
            make_order(
                f"{salesperson}{n}",
                **base_fields,
                **(overrides if n < flagged_count else {}),
            )
            for n in range(60)
        ]

    rows = [
        *make_orders("undercuts", "North", 30, unit_price="4"),
        *make_orders("cancels", "North", 25, status="Cancelled"),
        *make_orders("honest", "North", 2, quantity="-1"),
        *make_orders("generous", "Outlet", 50, discount_pct="20"),
        *make_orders("as generous", "Outlet", 48, discount_pct="20"),
        *make_orders("alone", "Kiosk", 60, quantity="-1"),
    ]
    prices = [(1, "Treats", dt.date(2020, 1, 1), Decimal(5))]
    data_dir = write_tables(
        tmp_path, pos_export=add_row_ids(rows * 2), product_prices=prices
    )
    scores = audits.salesperson_misuse_scores(spark, data_dir).collect()
    assert {row.order_count for row in scores} == {60} and len(scores) == 6
    assert {row.salesperson: row.main_sign for row in scores if row.needs_review} == {
        "undercuts": "override",
        "cancels": "cancellation",
    }
