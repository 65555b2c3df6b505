"""Tests that compare sketches, samples and frequent itemsets against exact counts."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.builders import collect_sorted_rows
from tests.comparison import fetch_sql_rows
from tillbook.plans.audits import sample_orders
from tillbook.plans.customers import customer_sketches, estimate_customers
from tillbook.plans.profiling import frequent_values
from tillbook.queries import audits, customers, export, performance, products
from tillbook.sources.tables import Tables

ORDERS_BY_GROUP = """-- uses: export_source, shop_orders
    SELECT (branch, {period}), list({value} ORDER BY {value}) FROM shop_orders
    WHERE is_latest AND branch IS NOT NULL AND date IS NOT NULL GROUP BY 1"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_customer_counts_are_within_tolerance(spark, data_dir):
    sql = """-- uses: export_source, typed_rows
        SELECT (period, branch), count(DISTINCT customer)
        FROM typed_rows, unnest([order_date[:7], order_date[:4], 'all']) AS p(period),
            unnest([split_part(pos_name, ' ', 1), NULL]) AS b(branch)
        WHERE customer IS NOT NULL AND pos_name IS NOT NULL AND date_value IS NOT NULL GROUP BY 1"""
    exact = dict(fetch_sql_rows(sql, data_dir))
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            customers.approx_branch_customers(spark, data_dir)
        )
    }
    assert actual == pytest.approx(exact, rel=0.03)


def test_sketch_union_deduplicates_overlapping_customers(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS customer",
        "string(id div 150000) AS pos_name",
        "'2021-07-01' AS order_date",
    )
    (estimate,) = estimate_customers(customer_sketches(df)).first()
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    groups = dict(
        fetch_sql_rows(
            ORDERS_BY_GROUP.format(period="year(date)", value="amount"), data_dir
        )
    )
    actual = collect_sorted_rows(
        performance.approx_order_value_quantiles(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for branch, year, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, x in enumerate(groups[branch, year], 1)
                if float(x) == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_export_frequent_values_match_exact_counts(spark, data_dir):
    sql = """SELECT name, value, count(*), count(*) / sum(count(*)) OVER (PARTITION BY name)
        FROM pos_export UNPIVOT (value FOR name IN (product_name, customer, pos_name, journal))
        GROUP BY name, value"""
    exact = fetch_sql_rows(sql, data_dir)
    actual = set(collect_sorted_rows(export.approx_frequent_values(spark, data_dir)))
    assert {row[:3] for row in exact if row[3] >= 0.01} <= actual
    assert actual <= {row[:3] for row in exact if row[3] >= 0.008}


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 10 THEN 'in' WHEN id % 1000 < 17 THEN 'out' ELSE string(id) END"
    df = spark.range(400_000, numPartitions=7).select(expr(value_expr).alias("name"))
    actual = collect_sorted_rows(frequent_values(df, ["name"]))
    assert actual == [("name", "in", pytest.approx(4000, abs=200))]


def test_stratified_sample_covers_all_groups_and_is_unbiased(spark, data_dir):
    sql = ORDERS_BY_GROUP.format(period="strftime(date, '%Y-%m')", value="order_row")
    groups = dict(fetch_sql_rows(sql, data_dir))
    sampled_rows = audits.audit_order_sample(spark, data_dir).collect()
    assert len({row.order_row for row in sampled_rows}) == len(sampled_rows)
    assert Counter(
        (row.branch, row.year_month, row.group_size) for row in sampled_rows
    ) == {(*key, len(group)): min(5, len(group)) for key, group in groups.items()}
    relative_ranks = [
        (groups[row.branch, row.year_month].index(row.order_row) + 0.5) / row.group_size
        for row in sampled_rows
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_and_not_on_partitioning(spark, awkward_dir):
    export_df = Tables(spark, awkward_dir).export()
    baseline = collect_sorted_rows(sample_orders(export_df, 2, seed=1))
    assert baseline == collect_sorted_rows(
        sample_orders(export_df.repartition(5), 2, seed=1)
    )
    assert baseline != collect_sorted_rows(sample_orders(export_df, 2, seed=2))


def test_frequent_baskets_match_brute_force(spark, awkward_dir):
    sql = """-- uses: export_source, baskets
        SELECT list(product_name) FROM baskets GROUP BY order_row"""
    baskets = [sorted(basket) for (basket,) in fetch_sql_rows(sql, awkward_dir)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in itertools.combinations(basket, size)
    )
    assert collect_sorted_rows(products.frequent_baskets(spark, awkward_dir)) == sorted(
        (list(itemset), len(itemset), n, n / len(baskets))
        for itemset, n in counts.items()
        if n >= 5
    )
