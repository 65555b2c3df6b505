"""Sales line aggregations, from the finest grain to wide tables pivoted by channel.

``sales`` is either the sales lines or any pre-aggregation that retains the required grouping keys.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, lit, posexplode

from tillbook.operators.columns import sum_where, sums
from tillbook.operators.reshape import label_columns, pivot_sums
from tillbook.rules import (
    APP,
    CHANNEL_SUFFIXES,
    DEFAULT_RULES,
    GROOMING,
    MEASURES,
    PRODUCT,
    SalesRules,
)
from tillbook.storage.scratch import materialize

TOTALS_KEYS = ("date", "branch", "salesperson", "payment_type", "sale_type")
SALESPERSON_DAY = ("branch", "date", "salesperson")


def sum_measures(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum sales and adjustments, grouped by the given keys."""
    return sales.groupBy(*keys).agg(*sums(MEASURES))


def order_totals(lines: DataFrame) -> DataFrame:
    """Sum measures by :data:`TOTALS_KEYS` and ``channel``; all report views build on this table."""
    return sum_measures(lines, *TOTALS_KEYS, "channel")


def channel_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """Split :func:`order_totals` into product, grooming and app tables."""
    return {
        channel: totals.filter(col("channel") == channel).drop("channel", "sale_type")
        for channel in CHANNEL_SUFFIXES
    }


def channel_row_counts(totals: DataFrame) -> DataFrame:
    """Count rows per channel and overall, to verify that the channel split drops no rows."""
    channel = col("channel")
    counts = [
        count_if(channel == name).alias(f"{name}_rows") for name in CHANNEL_SUFFIXES
    ]
    return totals.agg(*counts, count("*").alias("all_rows"))


def payment_pivot(sales: DataFrame, payment_types: Sequence[str]) -> DataFrame:
    """Pivot sales by payment type for each channel and salesperson-day, with measure totals.

    Unlisted payment types are summed into ``other_types``.
    """
    keys = ["channel", *SALESPERSON_DAY]
    columns = label_columns(payment_types, reserved=[*keys, *MEASURES, "other_types"])
    return pivot_sums(
        sales,
        keys,
        "payment_type",
        "total",
        columns,
        rest="other_types",
        totals=MEASURES,
    )


def channel_pivots(sales: DataFrame) -> dict[str, DataFrame]:
    """Build a salesperson-day pivot per channel, with a column for each of its payment types."""
    totals = materialize(
        sum_measures(sales, "channel", *SALESPERSON_DAY, "payment_type")
    )
    types = payment_types_by_channel(totals)
    pivots = {}
    for channel, table in channel_tables(totals).items():
        names = label_columns(
            types[channel], reserved=["channel", *SALESPERSON_DAY, *MEASURES]
        )
        columns = dict(sorted(names.items(), key=lambda item: item[1]))
        pivots[channel] = pivot_sums(
            table, SALESPERSON_DAY, "payment_type", "total", columns, totals=MEASURES
        )
    return pivots


def stacked_pivots(sales: DataFrame) -> DataFrame:
    """Union the :func:`channel_pivots` tables, adding a ``channel`` column."""
    keys = ["channel", *SALESPERSON_DAY]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            table.withColumn("channel", lit(name))
            for name, table in channel_pivots(sales).items()
        ),
    )
    return unioned.select(
        *keys, *sorted({*unioned.columns} - {*keys, *MEASURES}), *MEASURES
    )


def payment_types_by_channel(sales: DataFrame) -> dict[str, list[str]]:
    """Return the sorted distinct payment types for each channel."""
    # Safe to collect: the rules allow only a few dozen payment types, regardless of journal count.
    rows = sorted(sales.select("channel", "payment_type").distinct().collect())
    return {
        channel: [row.payment_type for row in rows if row.channel == channel]
        for channel in CHANNEL_SUFFIXES
    }


def channel_payment_table(sales: DataFrame) -> DataFrame:
    """Return one row per salesperson-day with each channel's measures and sales by payment type.

    Amounts are 0 when no lines match. Each amount column records its ``channel``, ``measure``
    and, where applicable, ``payment_type`` in its metadata.
    """
    totals = materialize(
        sum_measures(sales, *SALESPERSON_DAY, "channel", "payment_type")
    )
    columns = []
    for channel, payment_types in payment_types_by_channel(totals).items():
        for label, name in label_columns(
            payment_types, prefix=f"{channel}_sales_"
        ).items():
            metadata = {"channel": channel, "measure": "sales", "payment_type": label}
            columns.append(
                sales_paid_by(channel, [label]).alias(name, metadata=metadata)
            )
        for measure in MEASURES:
            amount = sum_where(col("channel") == channel, measure)
            metadata = {"channel": channel, "measure": measure}
            columns.append(amount.alias(f"{channel}_{measure}", metadata=metadata))
    return totals.groupBy(*SALESPERSON_DAY).agg(*columns)


def channel_payment_cells(table: DataFrame) -> DataFrame:
    """Unpivot :func:`channel_payment_table` to one row per ``amount``, labelled from metadata."""
    amount_fields = [field for field in table.schema if "measure" in field.metadata]
    label_arrays = {
        key: lit([field.metadata.get(key) for field in amount_fields]).cast(
            "array<string>"
        )
        for key in ("channel", "measure", "payment_type")
    }
    values = array(*(col(field.name).cast("decimal(38,8)") for field in amount_fields))
    cells = table.select(*SALESPERSON_DAY, posexplode(values).alias("at", "amount"))
    label_exprs = (
        labels[col("at")].alias(name) for name, labels in label_arrays.items()
    )
    return cells.select(*SALESPERSON_DAY, *label_exprs, "amount")


def channel_sums(channel: str, measures: Sequence[str] = MEASURES) -> dict[str, Column]:
    """Build sum expressions for a channel's measures, named with the channel suffix."""
    in_channel = col("channel") == channel
    return {
        name + CHANNEL_SUFFIXES[channel]: sum_where(in_channel, name)
        for name in measures
    }


def counter_sales(
    channel: str, rules: SalesRules = DEFAULT_RULES, zeroed: Collection[str] = ()
) -> dict[str, Column]:
    """Build sum expressions for a channel's sales by in-store payment type, such as ``cash_p``.

    Payment types in ``zeroed`` keep their column, but its value is always 0.
    """
    return {
        name
        + CHANNEL_SUFFIXES[channel]: sales_paid_by(
            channel, [] if label in zeroed else [label]
        )
        for label, name in label_columns(rules.shop_payment_types).items()
    }


def sales_paid_by(channel: str, payment_types: Sequence[str]) -> Column:
    """Build an expression that sums a channel's sales for the given payment types."""
    matches_payment_type = col("payment_type").isin(*payment_types)
    return sum_where((col("channel") == channel) & matches_payment_type, "total")


def salesperson_days(sales: DataFrame) -> DataFrame:
    """Pivot measures by channel for each salesperson-day; ``has_*`` flags the channels present."""
    columns = {}
    for channel, suffix in CHANNEL_SUFFIXES.items():
        columns[f"has{suffix}"] = bool_or(col("channel") == channel)
        columns.update(channel_sums(channel))
    return _pivot_channels(sales, SALESPERSON_DAY, ["channel"], columns)


def branch_days(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Pivot measures by channel per branch and trading day, including amounts the sheets omit."""
    is_other_payment = ~col("payment_type").isin(*rules.shop_payment_types)
    columns = {
        **counter_sales(PRODUCT, rules),
        **channel_sums(PRODUCT),
        **counter_sales(GROOMING, rules),
        "other_g": sum_where((col("channel") == GROOMING) & is_other_payment, "total"),
        **channel_sums(GROOMING),
        **channel_sums(APP),
    }
    return _pivot_channels(
        sales, ["branch", "date"], ["channel", "payment_type"], columns
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sum ``sales`` across all channels for each branch and trading day."""
    return sales.groupBy("branch", "date").agg(F.sum("total").alias("sales"))


def _pivot_channels(
    sales: DataFrame,
    keys: Sequence[str],
    pivot_keys: Sequence[str],
    columns: dict[str, Column],
) -> DataFrame:
    # Pre-aggregate in long format so each line updates four sums instead of one per output column.
    totals = sum_measures(sales, *keys, *pivot_keys)
    return totals.groupBy(*keys).agg(
        *(column.alias(name) for name, column in columns.items())
    )
