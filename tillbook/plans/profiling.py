"""Data profiling and quality checks to run on a new export before relying on its report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
)

from tillbook.functions.numbers import is_decimal_notation
from tillbook.functions.sales import parse_payment_type
from tillbook.operators.columns import sums
from tillbook.operators.ordered import Ordering
from tillbook.plans.cleaning import clean_export, drop_rows_without_subtotal
from tillbook.plans.lines import BATHCLUB, GIFT_COUPON, IS_REPORTABLE, classify_export
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sources.schemas import EXPORT_COLUMNS

# A frequent-items sketch of this size has a count error below 0.05% of its input rows.
_SKETCH_ITEMS = 6000
# Sketches are merged in two stages, so that no task merges one from every input partition.
_SKETCH_GROUPS = 256


def lookup_rows(export: DataFrame, pos_name: str, order_date: str) -> DataFrame:
    """Return the raw rows whose ``pos_name`` and ``order_date`` exactly match the given strings."""
    return export.filter(
        (col("pos_name") == pos_name) & (col("order_date") == order_date)
    )


def preview(export: DataFrame, num_rows: int) -> DataFrame:
    """Clean and number only the first rows, as their forward fill depends on no other rows."""
    first_rows = drop_rows_without_subtotal(export).orderBy("row_id").limit(num_rows)
    position = row_number().over(Window.orderBy("row_id"))
    return clean_export(
        first_rows.select(position.alias("position"), "*"), Ordering(["row_id"])
    )


def column_profile(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Return each string column's position, non-null count and inferred type (number or text)."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            bool_and(is_decimal_notation(col(name))).alias("all_numbers"),
            count(name).alias("non_null_count"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*profiles).alias("profiles"), count("*").alias("row_count"))
        .select(posexplode("profiles").alias("index", "profile"), "row_count")
        .selectExpr(
            "profile.column_name",
            "index + 1 AS position",
            "if(profile.all_numbers IS FALSE, 'text', 'number') AS apparent_type",
            "profile.non_null_count",
            "row_count",
        )
    )


def null_counts(export: DataFrame) -> DataFrame:
    """Count the nulls in each column before and after cleaning."""

    def count_nulls(df: DataFrame, output_column: str) -> DataFrame:
        counts = df.selectExpr(
            *(f"count_if({name} IS NULL) AS {name}" for name in EXPORT_COLUMNS)
        )
        return counts.unpivot([], None, "column_name", output_column)

    cleaned_counts = count_nulls(clean_export(export), "clean_nulls")
    return count_nulls(export, "raw_nulls").join(cleaned_counts, "column_name")


def row_accounting(export: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return a single row counting the export rows dropped at each step and those retained."""
    raw_counts = export.selectExpr(
        "count(*) AS raw_rows", "count_if(subtotal IS NULL) AS no_subtotal"
    )
    classified_counts = classify_export(export, rules).selectExpr(
        *(
            f"count_if(exclusion = '{name}') AS {name}"
            for name in (GIFT_COUPON, BATHCLUB)
        ),
        "count(reason) AS rejected",
        f"count_if({IS_REPORTABLE}) AS retained",
    )
    all_counts = raw_counts.unionByName(classified_counts, allowMissingColumns=True)
    return all_counts.agg(*sums(all_counts.columns))


def payment_type_map(export: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return each journal name in the raw export with its mapped payment type and row count."""
    journals = export.filter("journal IS NOT NULL").groupBy("journal").count()
    payment_type = parse_payment_type(col("journal"), rules).alias("payment_type")
    return journals.select("journal", payment_type, col("count").alias("row_count"))


def distinct_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number the distinct values of categorical columns, such as branch, by first appearance."""
    first_seen_window = Window.partitionBy("column_name").orderBy("first_row_id")
    return (
        lines.unpivot("row_id", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.min("row_id").alias("first_row_id"))
        .withColumn("position", row_number().over(first_seen_window))
    )


def sale_type_counts(lines: DataFrame) -> DataFrame:
    """Rank sale types by descending line count. There are only a few dozen types."""
    frequency_window = Window.orderBy(desc("line_count"), "sale_type")
    counts = lines.groupBy("sale_type").agg(count("*").alias("line_count"))
    return counts.withColumn("position", row_number().over(frequency_window))


def discount_control_total(lines: DataFrame) -> DataFrame:
    """Return a single row with the total discount and its three components."""
    totals = lines.agg(
        *sums(["discount", "price_discount", "percent_discount", "discount_fixed"])
    )
    return totals.toDF(
        "total_discount", "price_discount", "percent_discount", "fixed_discount"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Use sketches to find values in at least ``min_share`` of their column's non-null rows.

    There are no false negatives, but values down to 90% of ``min_share`` may be included, and
    ``row_count`` is approximate. Only sketches are shuffled, so cost is independent of cardinality.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("the sketches resolve shares from 0.005 to 1")
    threshold = 0.9 * min_share
    top_k = int(1 / (0.8 * min_share)) + 1
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("merge_group", pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_SKETCH_ITEMS}) AS sketch"),
            count("*").alias("seen"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_SKETCH_ITEMS}) AS sketch"),
            *sums(["seen"]),
        )
        .selectExpr(
            "column_name", "seen", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= col("seen") * threshold)
        .selectExpr("column_name", "item AS value", "count AS row_count")
    )
