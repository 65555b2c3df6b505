"""Entity resolution for customer names, so spelling variants share one order history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    ifnull,
    max_by,
    row_number,
    struct,
    when,
)

from tillbook.functions.text import name_key, typo_keys
from tillbook.operators.graph import find_ancestors
from tillbook.operators.sizing import repartition_for_compute
from tillbook.storage.scratch import materialize

# A spelling is only treated as a typo if the candidate correction is at least this many times as
# frequent, or if the spelling occurs once and the candidate more than once.
CANONICAL_SPELLING_FACTOR = 3


def resolve_customers(orders: DataFrame) -> DataFrame:
    """Map each raw ``customer`` name to its canonical ``resolved_customer``.

    Names that differ only in case, accents or spacing are merged (``link`` is ``formatting``). A
    name one typo away from another is also merged (``typo``), provided it is much less frequent
    and the other name appears in its primary branch. Two regular customers with similar names
    therefore stay separate, as do two one-time customers and names that differ in a number. The
    most frequent spelling becomes the canonical name.
    """
    name_counts = materialize(
        orders.groupBy("customer", "branch")
        .count()
        .withColumn("key", name_key(col("customer")))
    )
    spellings = name_counts.groupBy("key", "customer").agg(
        F.sum("count").alias("order_count")
    )
    canonical = expr(
        "min_by(customer, struct(-order_count, length(customer), customer)) AS spelling"
    )
    name_keys = materialize(
        spellings.groupBy("key").agg(F.sum("order_count").alias("uses"), canonical)
    )
    # Each correction points to a more frequent key, so the most frequent ancestor is the root.
    root_keys = (
        find_ancestors(_find_typo_corrections(name_counts, name_keys))
        .join(name_keys.withColumnRenamed("key", "ancestor"), "ancestor")
        .groupBy(col("node").alias("key"))
        .agg(max_by("ancestor", struct("uses", "ancestor")).alias("root"))
    )
    match_type = (
        when(expr("customer = resolved_customer"), "same")
        .when(expr("key = root"), "formatting")
        .otherwise("typo")
    )
    return (
        spellings.join(root_keys, "key", "left")
        .withColumn("root", ifnull("root", "key"))
        .join(
            name_keys.selectExpr("key AS root", "spelling AS resolved_customer"), "root"
        )
        .select(
            "customer", "resolved_customer", match_type.alias("link"), "order_count"
        )
    )


def _find_typo_corrections(name_counts: DataFrame, name_keys: DataFrame) -> DataFrame:
    """Map each misspelled key to its correction; targets that need no correction map to null.

    Keys in a branch that share a typo hash are one typo apart, and only the most frequent can be
    the correction. Taking that maximum is exact and avoids pairwise comparisons.
    """
    typo_hashes = materialize(
        repartition_for_compute(name_keys, "key").select(
            "key", "uses", explode(typo_keys(col("key"))).alias("hash")
        )
    )
    shared_hashes = materialize(typo_hashes.groupBy("hash").count().filter("count > 1"))
    branch_rank_window = Window.partitionBy("key").orderBy(desc("count"), "branch")
    branches = (
        name_counts.dropna()
        .groupBy("key", "branch")
        .agg(F.sum("count").alias("count"))
        .withColumn("at_home", row_number().over(branch_rank_window) == 1)
    )
    candidates = materialize(
        typo_hashes.join(shared_hashes, "hash", "left_semi").join(branches, "key")
    )
    top_keys = candidates.groupBy("branch", "hash").agg(
        expr("max(struct(uses, key)) AS meant")
    )
    corrections = materialize(
        candidates.filter("at_home")
        .join(top_keys, ["branch", "hash"])
        .groupBy("key", "uses")
        .agg(F.max("meant").alias("meant"))
        .filter(f"meant.uses >= if(uses = 1, 2, {CANONICAL_SPELLING_FACTOR} * uses)")
        .selectExpr("key", "meant.key AS meant")
    )
    target_keys = corrections.selectExpr("meant AS key").distinct()
    return corrections.join(target_keys, "key", "full")
