"""Exact frequent itemset mining over baskets.

The input has one row per ``basket`` and ``item``, with no duplicates. It is read multiple times,
so it should be materialized. No basket is skipped or truncated, regardless of its size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from tillbook.operators.sizing import repartition_for_compute
from tillbook.storage.scratch import materialize

# Baskets are split into tiles of about this many items; a unit of work is one pair of tiles.
TILE_SIZE = 128
# Baskets excluded from candidate generation are tracked in a bitmask that must fit in one long.
_MAX_BITMASK_ITEMS = 63


def frequent_pairs(
    df: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets.

    ``together`` counts the baskets with both items, ``count_a`` and ``count_b`` those with each.

    None of the optimizations affect the result. Infrequent items are pruned. The ``min_count - 1``
    largest baskets cannot make a pair frequent on their own, so they can be excluded from candidate
    generation; a per-item bitmask adds their counts back. Identical baskets are deduplicated and
    weighted. The remaining work is distributed across tasks in tiles and pre-aggregated before
    the shuffle.
    """
    sizes = materialize(df.groupBy("basket").count().filter(col("count") > tile_size))
    by_size = sizes.orderBy(desc("count"), "basket")
    excluded_ids = [
        row.basket for row in by_size.take(min(min_count - 1, _MAX_BITMASK_ITEMS))
    ]
    bits = [
        when(col("basket") == basket, 1 << bit)
        for bit, basket in enumerate(excluded_ids)
    ]
    mask = bit_or(coalesce(*bits, lit(0)).cast("long"))
    items = materialize(
        df.groupBy("item")
        .agg(count("*").alias("baskets"), mask.alias("mask"))
        .filter(col("baskets") >= min_count)
        .withColumn("code", monotonically_increasing_id())
    )
    encoded = (
        df.filter(~col("basket").isin(excluded_ids))
        .join(items.select("item", "code"), "item")
        .join(
            sizes.selectExpr("basket", f"ceil(count / {tile_size}) AS tiles"),
            "basket",
            "left",
        )
        .fillna({"tiles": 1})
    )

    def build_item_lookup(side: str) -> DataFrame:
        return items.selectExpr(
            f"code AS {side}", f"struct(item, baskets, mask) AS {side}_item"
        )

    return (
        _count_candidates(encoded)
        .filter(col("together") >= min_count - len(excluded_ids))
        .join(build_item_lookup("low"), "low")
        .join(build_item_lookup("high"), "high")
        .selectExpr(
            "least(low_item, high_item) AS a",
            "greatest(low_item, high_item) AS b",
            "together + bit_count(low_item.mask & high_item.mask) AS together",
        )
        .filter(col("together") >= min_count)
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "together",
            "a.baskets AS count_a",
            "b.baskets AS count_b",
        )
    )


def _count_candidates(encoded: DataFrame) -> DataFrame:
    """Count the baskets that contain each pair of item codes ``low < high``."""
    tiles = materialize(
        encoded.groupBy(
            "basket", "tiles", expr("pmod(xxhash64(code), tiles)").alias("tile")
        )
        .agg(sort_array(collect_list("code")).alias("codes"))
        .filter("tiles > 1 OR size(codes) > 1")
    )
    intra_tile_pairs = (
        tiles.groupBy("codes")
        .agg(count("*").alias("weight"))
        .selectExpr("weight", "codes", "posexplode(codes) AS (at, code)")
        .selectExpr(
            "weight", "code", "explode(slice(codes, at + 2, size(codes))) AS partner"
        )
    )
    large_basket_tiles = tiles.filter("tiles > 1")
    left_tiles = large_basket_tiles.filter("tile < tiles - 1").selectExpr(
        "basket",
        "tile AS first",
        "explode(sequence(tile + 1, tiles - 1)) AS second",
        "codes",
    )
    right_tiles = large_basket_tiles.filter("tile > 0").selectExpr(
        "basket",
        "explode(sequence(0, tile - 1)) AS first",
        "tile AS second",
        "codes AS partners",
    )
    cross_tile_pairs = (
        repartition_for_compute(left_tiles, "basket", "first", "second")
        .join(right_tiles, ["basket", "first", "second"])
        .selectExpr("explode(codes) AS code", "partners")
        .selectExpr("1L AS weight", "code", "explode(partners) AS partner")
    )
    return (
        intra_tile_pairs.unionByName(cross_tile_pairs)
        .selectExpr(
            "least(code, partner) AS low", "greatest(code, partner) AS high", "weight"
        )
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("together"))
    )


def frequent_itemsets(
    df: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all itemsets, of any size, that occur in at least ``min_count`` baskets.

    The result has each itemset's sorted ``items`` and its support count in ``baskets``. Itemsets
    grow by one item per iteration. For each frequent prefix, baskets are projected onto the items
    that extend it to another frequent itemset, and identical projections merge into one weighted
    row. Items are encoded as integers, and large baskets are split into tiles.
    """
    singletons = materialize(
        df.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
    pairs = materialize(frequent_pairs(df, min_count, tile_size))
    results = [
        singletons.selectExpr("array(item) AS items", "baskets"),
        pairs.selectExpr("array(item_a, item_b) AS items", "together AS baskets"),
    ]
    # Each item of a larger itemset is in at least two frequent pairs. Only those items are
    # collected, and their number is at most the row count divided by ``min_count``.
    degrees = (
        pairs.selectExpr("explode(array(item_a, item_b)) AS item")
        .groupBy("item")
        .count()
    )
    codes = materialize(
        degrees.filter("count > 1").select(
            "item", monotonically_increasing_id().alias("code")
        )
    )
    baskets = (
        df.join(codes, "item")
        .groupBy("basket")
        .agg(sort_array(collect_list("code")).alias("rest"))
        .filter("size(rest) > 2")
        .selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS weight")
    )
    projected = _extend_prefixes(baskets, tile_size)
    frequent = (
        pairs.join(codes.toDF("item_a", "a"), "item_a")
        .join(codes.toDF("item_b", "b"), "item_b")
        .selectExpr("array(least(a, b)) AS prefix", "greatest(a, b) AS code")
    )
    larger_itemsets = []
    while True:
        extensions = frequent.groupBy("prefix").agg(
            collect_list("code").alias("extensions")
        )
        extensions = materialize(extensions.filter("size(extensions) > 1"))
        if extensions.isEmpty():
            break
        pruned = projected.join(extensions, "prefix").withColumn(
            "rest", sort_array(array_intersect("extensions", "rest"))
        )
        projected = _extend_prefixes(pruned, tile_size)
        frequent = materialize(
            projected.selectExpr("prefix", "explode(rest) AS code", "weight")
            .groupBy("prefix", "code")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= min_count)
        )
        larger_itemsets.append(
            frequent.selectExpr("array_append(prefix, code) AS codes", "baskets")
        )
    if larger_itemsets:
        results.append(
            _decode_itemsets(reduce(DataFrame.unionByName, larger_itemsets), codes)
        )
    return reduce(DataFrame.unionByName, results)


def _extend_prefixes(projected: DataFrame, tile_size: int) -> DataFrame:
    """Extend ``prefix`` with each code in ``rest``, keeping the suffix after that code.

    Only one row per tile is shuffled and materialized; suffixes are generated lazily downstream.
    """
    tiles = materialize(
        projected.filter("size(rest) > 1")
        .selectExpr("*", f"explode(sequence(1, size(rest) - 1, {tile_size})) AS first")
        .groupBy("prefix", expr("slice(rest, first, size(rest))").alias("rest"))
        .agg(F.sum("weight").alias("weight"))
    )
    tile_codes = f"slice(rest, 1, least({tile_size}, size(rest) - 1))"
    return tiles.selectExpr("*", f"posexplode({tile_codes}) AS (at, code)").selectExpr(
        "array_append(prefix, code) AS prefix",
        "slice(rest, at + 2, size(rest)) AS rest",
        "weight",
    )


def _decode_itemsets(itemsets: DataFrame, codes: DataFrame) -> DataFrame:
    return (
        itemsets.withColumn("code", explode("codes"))
        .join(codes, "code")
        .groupBy("codes", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .drop("codes")
    )
