"""Tests for the generic operators against sequential Python reference implementations."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, shiftright, spark_partition_id

from tests.builders import make_df, collect_sorted_rows
from tillbook.operators import graph, intervals, itemsets, ordered, ranking, reshape
from tillbook.operators.calendar import Period, daily_series
from tillbook.operators.columns import ensure_columns, sums
from tillbook.operators.layout import Block, layout_cells
from tillbook.operators.ordered import Ordering


@pytest.mark.parametrize("block_bits", [(), (3,), (7, 2), (8, 4, 0)])
def test_prefix_scans_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(1)
    rows = [
        (position, rng.choice("ab"), *rng.choices([None, 1, 2, 3], [30, 1, 1, 1], k=2))
        for position in rng.sample(range(-600, 600), 400)
    ]
    expected_fill = []
    expected_lag = []
    expected_sum = []
    state = {}
    for position, key, *values in sorted(rows):
        last_values, totals = state.get(key, ([None, None], [None, None]))
        expected_lag.append((position, key, *last_values))
        last_values = [
            value or previous for value, previous in zip(values, last_values)
        ]
        totals = [
            (value or 0) + (previous or 0) or None
            for value, previous in zip(values, totals)
        ]
        expected_fill.append((position, key, *last_values))
        expected_sum.append((position, key, *totals))
        state[key] = (last_values, totals)

    df = make_df(spark, rows, "place bigint, key string, x int, y int")
    ordering = Ordering(
        ["place"], [shiftright("place", n) for n in block_bits], ["key"]
    )
    assert (
        collect_sorted_rows(ordered.forward_fill(df, ["x", "y"], ordering))
        == expected_fill
    )
    assert (
        collect_sorted_rows(ordered.lag_ignore_nulls(df, ["x", "y"], ordering))
        == expected_lag
    )
    assert (
        collect_sorted_rows(ordered.running_sum(df, ["x", "y"], ordering))
        == expected_sum
    )


def test_forward_fill_spans_full_bigint_id_range(spark):
    rows = zip(
        [-(2**63), -(2**40), -1, 0, 2**33, 2**63 - 1],
        [None, "a", None, None, "b", None],
    )
    df = make_df(spark, rows, "id bigint, value string").withColumnRenamed(
        "value", "odd.name"
    )
    ordering = Ordering.by_id("id")
    assert len(ordering.blocks) == 3
    filled = collect_sorted_rows(ordered.forward_fill(df, ["odd.name"], ordering))
    assert [value for _, value in filled] == [None, "a", "a", "a", "b", "b"]


@pytest.mark.parametrize("bitmap_bytes", [ordered.LARGEST_BITMAP_BYTES, 0])
def test_sparse_ids_get_consecutive_row_numbers(spark, monkeypatch, bitmap_bytes):
    monkeypatch.setattr(ordered, "LARGEST_BITMAP_BYTES", bitmap_bytes)
    ids = [2**63 - 1, *random.Random(1).sample(range(-9000, 9000), 300), -(2**63)]
    ids += range(2**33 - 70, 2**33 + 4200)
    df = make_df(spark, [(n,) for n in ids], "id bigint")
    numbered_df = ordered.number_rows(df, "place", Ordering.by_id("id"))
    assert collect_sorted_rows(numbered_df, "place", "id") == list(
        enumerate(sorted(ids), 1)
    )


@pytest.mark.parametrize("ids", [[5, 5, 7], [None, 5, 7]])
def test_duplicate_and_null_ids_get_unique_row_numbers(spark, ids):
    df = make_df(spark, [(n,) for n in ids], "id bigint")
    numbered_df = ordered.number_rows(df, "place", Ordering.by_id("id"))
    assert collect_sorted_rows(numbered_df, "place", "id") == list(enumerate(ids, 1))


def test_numbering_by_id_preserves_partitioning(spark):
    df = spark.range(0, 90_000, 3, 7).withColumn("origin", spark_partition_id())
    numbered_df = ordered.number_rows(df, "place", Ordering.by_id("id"))
    is_shuffled = "origin != spark_partition_id()"
    is_misnumbered = "place != id / 3 + 1"
    assert (
        numbered_df.selectExpr(f"{is_shuffled} OR {is_misnumbered} AS fault")
        .filter("fault")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("month", "days"),
    [("2021-02", 28), ("2020-02", 29), ("2021-04", 30), ("2021-12", 31)],
)
def test_month_lengths(month, days):
    assert Period.month(month).last.day == days


@pytest.mark.parametrize("month", ["2021-7", "2021-13", "JUL", "2021-07-01"])
def test_rejects_malformed_months(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        Period.month(month)


def test_daily_series_keeps_inactive_keys_and_drops_dates_outside_period(spark):
    def feb_date(day):
        return dt.date(2020, 2, day)

    rows = [
        ("a", feb_date(28), 1),
        ("a", feb_date(28), -1),
        ("a", feb_date(1), 5),
        ("b", feb_date(26), 7),
    ]
    rows += [
        ("c", feb_date(27), 2),
        ("c", feb_date(29), 3),
        ("c", dt.date(2020, 3, 1), 4),
    ]
    df = make_df(spark, rows, "key string, date date, amount int")
    series_df = daily_series(
        df, ["key"], sums(["amount"]), Period.rest_of_month(feb_date(27))
    )
    assert collect_sorted_rows(series_df) == [
        *[
            ("a", feb_date(27), True, 0),
            ("a", feb_date(28), False, 0),
            ("a", feb_date(29), True, 0),
        ],
        *[
            ("b", feb_date(27), True, 0),
            ("b", feb_date(28), True, 0),
            ("b", feb_date(29), True, 0),
        ],
        *[
            ("c", feb_date(27), False, 2),
            ("c", feb_date(28), True, 0),
            ("c", feb_date(29), False, 3),
        ],
    ]


def test_pivot_distinguishes_missing_cells_from_zero_sums(spark):
    rows = [(1, "x", 2), (1, "x", -2), (1, "z", 3), (1, None, 4), (2, "", 5)]
    df = make_df(spark, rows, "key int, label string, value int")
    columns = reshape.label_columns(["x", ""])
    wide_df = reshape.pivot_sums(
        df, ["key"], "label", "value", columns, rest="z", totals=["value"]
    )
    assert wide_df.columns == ["key", "x", "unmatched", "z", "value"]
    assert collect_sorted_rows(wide_df) == [(1, 0, None, 7, 7), (2, None, 5, None, 5)]
    assert collect_sorted_rows(ensure_columns(wide_df, ["X", "w"]), "x", "w") == [
        (None, 0),
        (0, 0),
    ]


def test_rejects_labels_with_colliding_column_names():
    with pytest.raises(ValueError, match="CASH"):
        reshape.label_columns(["Cash", "CASH"])
    with pytest.raises(ValueError, match="Total"):
        reshape.label_columns(["Total"], prefix="app_", reserved=["app_total"])


def test_layout_places_headers_numbers_text_and_missing_columns(spark):
    df = make_df(
        spark, [("s", "2", 5), ("s", "1", 4)], "sheet string, name string, amount int"
    )
    blocks = [Block(1, 1, ["name"]), Block(2, 3, ["amount", "absent"], header=True)]
    assert collect_sorted_rows(
        layout_cells(df, blocks, ["sheet"], "name", {"amount": "It's"})
    ) == [
        ("s", 1, 1, None, "1"),
        *[
            ("s", 2, 1, None, "2"),
            ("s", 2, 3, None, "It's"),
            ("s", 2, 4, None, "absent"),
        ],
        *[("s", 3, 3, 4.0, None), ("s", 3, 4, 0.0, None)],
        *[("s", 4, 3, 5.0, None), ("s", 4, 4, 0.0, None)],
    ]
    with pytest.raises(ValueError, match="same sheet column"):
        layout_cells(df, [*blocks, Block(1, 4, ["name"])], ["sheet"], "name")


def test_quantile_scores_count_strictly_smaller_rows(spark):
    rng = random.Random(2)
    tied_values = rng.choices([1, 2, 9], [5, 1, 1], k=97)
    rows = [(value, Decimal(rng.randrange(-900, 900)) / 8) for value in tied_values]
    df = make_df(spark, rows, "tied int, money decimal(15,3)")
    scored_df = ranking.with_quantile_scores(
        df, {"a": col("tied"), "b": col("money")}, 5
    )
    assert collect_sorted_rows(scored_df) == sorted(
        (
            *row,
            *(1 + 5 * sum(other[i] < row[i] for other in rows) // 97 for i in (0, 1)),
        )
        for row in rows
    )


def test_range_splits_are_contiguous_and_cover_all_rows(spark):
    ids = [*range(20), *range(2**60, 2**60 + 10)]
    split_dfs = ranking.split_by_range(
        make_df(spark, [(n,) for n in ids], "id bigint"), "id", 3
    )
    split_ids = [
        [n for (n,) in collect_sorted_rows(split_df)] for split_df in split_dfs
    ]
    assert all(split_ids) and list(itertools.chain(*split_ids)) == ids


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(-500, 500), 260)
    chain, star = nodes[:200], nodes[200:259]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], n) for n in star),
        (nodes[-1], nodes[-1]),
    ]
    components_df = graph.connected_components(
        make_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (n, min(component)) for component in (chain, star) for n in component
    )


def test_find_ancestors_handles_deep_trees_and_cycles(spark):
    parents = {n: n + 1 for n in range(40)} | {
        40: 35,
        50: 50,
        51: None,
        52: 999,
        53: 52,
    }
    expected = set()
    for start in parents:
        node = start
        while node in parents and (start, node) not in expected:
            expected.add((start, node))
            node = parents[node]
    ancestors_df = graph.find_ancestors(
        make_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert collect_sorted_rows(ancestors_df) == sorted(expected)


def random_baskets(seed, items, sizes):
    rng = random.Random(seed)
    return [sorted(rng.sample(items, size)) for size in sizes]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, rows, "basket bigint, item string")


@pytest.mark.parametrize(("min_count", "tile_size"), [(1, 4), (5, 4), (5, 128)])
def test_frequent_pairs_are_exact_with_tiling_and_oversized_baskets(
    spark, min_count, tile_size
):
    items = [f"p{n}" for n in range(40)] + ["Ａ", "\U0001d400"]
    baskets = random_baskets(4, items, [1, 2, 3, 5] * 20 + [42, 30, 30, 25, 20, 20, 12])
    baskets += baskets[:10]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    pairs_df = itemsets.frequent_pairs(
        make_basket_items_df(spark, baskets), min_count, tile_size
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    )


def test_finds_frequent_itemsets_of_any_size(spark):
    baskets = (
        random_baskets(5, list("abcdefghijk"), [1, 2, 3, 4, 6] * 8)
        + [list("bdfghk")] * 4
    )
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in itertools.combinations(basket, size)
    )
    actual = collect_sorted_rows(
        itemsets.frequent_itemsets(make_basket_items_df(spark, baskets), 4, tile_size=2)
    )
    assert actual == sorted((list(subset), n) for subset, n in counts.items() if n >= 4)
    assert max(len(items) for items, _ in actual) == 6


def test_merge_spans_gap_threshold_is_inclusive(spark):
    def make_ts(minutes):
        return dt.datetime(2021, 3, 28, 1) + dt.timedelta(minutes=minutes)

    spans = [(0, 200), (40, 40), (230, 230), (260.001, 261), (400, 400)]
    rows = [("till", make_ts(start), make_ts(end), 1) for start, end in spans]
    df = make_df(
        spark, rows, "key string, start timestamp_ntz, end timestamp_ntz, n int"
    )
    merged_df = intervals.merge_spans(df, ["key"], "start", "end", 30)
    assert collect_sorted_rows(merged_df, "start", "end", "n") == [
        (make_ts(0), make_ts(230), 3),
        (make_ts(260.001), make_ts(261), 1),
        (make_ts(400), make_ts(400), 1),
    ]


@pytest.mark.parametrize("hours", [5, 40])
def test_24_hour_totals_distinguish_anchors_with_same_timestamp(spark, hours):
    times = [dt.datetime(2021, 7, 1) + dt.timedelta(hours=n) for n in range(hours)]
    keyed_times = [(key, time) for key in ("a", None) for time in times] + [
        ("b", times[0])
    ]
    anchor_rows = [(n, *pair) for n, pair in enumerate(keyed_times * 2)]
    anchors_df = make_df(
        spark, anchor_rows, "id bigint, key string, time timestamp_ntz"
    )
    event_rows = [(*pair, 2) for pair in keyed_times]
    events_df = make_df(
        spark, event_rows, "key string, time timestamp_ntz, amount bigint"
    )
    expected = []
    for anchor_id, key, time in anchor_rows:
        count = sum(
            k == key and time <= t <= time + dt.timedelta(1) for k, t in keyed_times
        )
        expected.append((anchor_id, count, 2 * count, time))
    totals_df = intervals.sum_next_24_hours(anchors_df, events_df, ["key"], keep=["id"])
    assert (
        collect_sorted_rows(totals_df, "id", "event_count", "amount", "first_event")
        == expected
    )
