"""Tests for physical plan properties that matter at scale but do not affect query results."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import to_csv, make_line, add_row_ids, make_order, write_tables
from tillbook.operators.graph import connected_components
from tillbook.operators.sizing import bloom_prefilter
from tillbook.plans.losses import match_refunds
from tillbook.plans.upload_overlaps import duplicate_uploads, overlap_groups
from tillbook.queries.catalog import all_queries
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import materialize

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 1000,
}
# Scale the AQE thresholds down to the test data so a key with a third of the rows counts as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 8,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
}


@pytest.fixture
def plan_at_scale(spark, small_dir, settings, capsys):
    """Return a function that explains a query as if no part of the export fit in a broadcast."""

    def explain(query_name):
        all_queries()[query_name](spark, small_dir).explain()
        return capsys.readouterr().out

    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": False})
    return explain


@pytest.fixture
def written_plans(settings, monkeypatch, capsys):
    """Capture the final physical plan of every Parquet write, with auto-broadcast disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        writer._df.collect()
        writer._df.explain()
        plans.append(capsys.readouterr().out.partition("== Initial Plan ==")[0])
        original_write(writer, path)

    settings(NO_BROADCAST_CONF)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_skew_join_keys(plans):
    """Return the first key of each join in which AQE split a skewed partition."""
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", "".join(plans)))


def test_forward_fill_shuffles_rows_once_and_scans_twice(plan_at_scale):
    plan = plan_at_scale("forward_fill")
    main_subplan = plan[: plan.index("FileScan")]
    assert main_subplan.count("Exchange") == 1 and "SinglePartition" not in main_subplan
    assert plan.count("FileScan") == 2


def test_unused_columns_are_pruned_and_numbers_are_parsed_once(plan_at_scale):
    plan = plan_at_scale("order_totals")
    assert not re.search(
        "ReadSchema: .*(customer|status|order_total|external_id)", plan
    )
    assert sum("RLIKE(subtotal" in node for node in plan.splitlines()) == 1


def test_lookup_filters_are_pushed_down_to_scan(plan_at_scale):
    assert "EqualTo(pos_name,Velmora)" in plan_at_scale("lookup_raw_rows")


@pytest.mark.parametrize("name", ["scan_csv_export", "upload_validation"])
def test_uploaded_csv_is_parsed_once_before_any_shuffle(
    spark, small_dir, written_plans, name
):
    all_queries()[name](spark, small_dir)
    plan = "".join(written_plans)
    assert len(re.findall("ReadSchema: .*csv_text", plan)) == 1
    assert sum("regexp_extract_all(text" in node for node in plan.splitlines()) == 1
    assert sum("split(record" in node for node in plan.splitlines()) == 1
    assert "Exchange" not in plan[plan.index("split(record") : plan.index("FileScan")]


def test_quarantine_prefilters_export_before_shuffle(spark, small_dir, written_plans):
    all_queries()["daily_sales_report"](spark, small_dir)
    summary_plan, quarantine_plan = (
        plan for plan in written_plans if "pos_export" in plan
    )
    assert (
        summary_plan[: summary_plan.index("FileScan")].count(
            "Exchange hashpartitioning(_block"
        )
        == 1
    )
    main_subplan = quarantine_plan[: quarantine_plan.index("FileScan")]
    assert "Exchange" not in main_subplan[main_subplan.index("BroadcastHashJoin") :]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 100)
    filtered_df = bloom_prefilter(spark.range(1_000_000), keys_df, "id")
    counts = filtered_df.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 != 0)"
    ).first()
    assert counts[0] == 10_000 and counts[1] < 10


def test_orders_are_materialized_with_one_shuffle_by_row_block(
    spark, small_dir, written_plans
):
    all_queries()["order_summary"](spark, small_dir)
    (plan,) = written_plans
    assert re.findall(r"Exchange \w+\((\w+)", plan[: plan.index("FileScan")]) == [
        "_block_2"
    ]


def test_refund_matching_uses_skew_join_for_hot_key(
    spark, tmp_path, settings, written_plans
):
    rows = [
        make_order(f"o{n}", customer=f"c{n}" if n % 3 else "walk-in")
        for n in range(3000)
    ]
    data_dir = write_tables(
        tmp_path, pos_export=add_row_ids([*rows, make_line(quantity="-1")])
    )
    settings(LOW_SKEW_THRESHOLD_CONF)
    match_refunds(Tables(spark, data_dir).export())
    assert "customer" in get_skew_join_keys(written_plans)


def test_duplicate_and_overlap_detection_use_skew_joins(
    spark, tmp_path, settings, written_plans
):
    csv_texts = (
        to_csv([make_order(f"o{n}" if n % 3 else "shared")]) for n in range(1500)
    )
    timestamps = (
        dt.datetime(2021, 8, 1) + dt.timedelta(seconds=n * n / 7) for n in range(1500)
    )
    rows = [
        (n, ts, "f", "JUL", "2021", text)
        for n, (ts, text) in enumerate(zip(timestamps, csv_texts))
    ]
    uploads_df = (
        Tables(spark, write_tables(tmp_path, export_uploads=rows))
        .uploads()
        .repartition(3)
    )
    settings(LOW_SKEW_THRESHOLD_CONF)
    materialize(duplicate_uploads(uploads_df))
    materialize(overlap_groups(uploads_df))
    assert {"content", "external_id", "group_id"} <= get_skew_join_keys(written_plans)


def test_connected_components_uses_skew_join_for_hub_node(
    spark, settings, written_plans
):
    settings(LOW_SKEW_THRESHOLD_CONF)
    connected_components(
        spark.range(3000).selectExpr("id", "if(id % 3 = 0, 1L, id + 5000)")
    )
    assert "low" in get_skew_join_keys(written_plans)


@pytest.mark.parametrize("name", ["top_products", "audit_order_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_at_scale, name):
    assert re.search("WindowGroupLimit .*Partial", plan_at_scale(name))


@pytest.mark.parametrize(
    "name",
    ["fill_missing_dates", "price_overrides", "sales_rollup", "month_to_date_pacing"],
)
def test_plan_has_no_nested_loop_joins_python_udfs_or_broadcasts(plan_at_scale, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|BroadcastExchange", plan_at_scale(name)
    )
