"""Ranking and quantile operators that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from tillbook.operators.ordered import Ordering, running_sum
from tillbook.storage.scratch import materialize

# Log-scale blocks about 0.1% wide keep the block count low for any range of monetary values.
_BLOCKS_PER_LOG_UNIT = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1000, Spark applies the per-group limit in each task before the shuffle, so
    skewed groups cost no more than others.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def split_by_range(df: DataFrame, col_name: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` similarly sized, contiguous ranges of a non-null column."""
    if num_splits == 1:
        return [df]
    quantiles = [index / num_splits for index in range(1, num_splits)]
    # Collect the cutoffs as strings to avoid time zone conversion in Python.
    cutoffs = df.agg(
        percentile_approx(col_name, quantiles, 1000).cast("array<string>")
    ).first()[0]
    if cutoffs is None:
        return [df] * num_splits
    value = col(col_name)
    data_type = df.schema[col_name].dataType
    predicates = [value <= lit(cutoff).cast(data_type) for cutoff in cutoffs]
    bounds = zip([lit(False), *predicates], [*predicates, lit(True)])
    return [
        df.filter(~up_to_lower & up_to_upper) for up_to_lower, up_to_upper in bounds
    ]


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_bands: int
) -> DataFrame:
    """Add an exact quantile score column for each metric.

    The score is ``1 + floor(num_bands * rows with a smaller value / total rows)``. Metrics must be
    non-null numbers with at most three decimal places. Scores depend only on each band's upper
    bound, so the bounds are computed from a histogram without sorting the input rows. ``df`` is
    read twice.
    """
    decimal_cols = {
        name: value.cast("decimal(38,3)") for name, value in metrics.items()
    }
    histogram = materialize(
        df.select(posexplode(array(*decimal_cols.values())).alias("metric", "value"))
        .groupBy("metric", "value")
        .agg(count("*").alias("rows"))
    )
    log_block = floor(signum("value") * log1p(F.abs("value")) * _BLOCKS_PER_LOG_UNIT)
    cumulative = running_sum(
        histogram.withColumn("rows_so_far", col("rows")),
        ["rows_so_far"],
        Ordering(by=["value"], blocks=[log_block], within=["metric"]),
    )
    band = expr(f"({num_bands} * (rows_so_far - rows)) div {max(df.count(), 1)}").alias(
        "band"
    )
    upper_bounds = (
        cumulative.groupBy("metric", band)
        .agg(F.max("value").alias("largest"))
        .collect()
    )

    def build_score(metric: int, value: Column) -> Column:
        bounds = sorted(
            (row.band, row.largest) for row in upper_bounds if row.metric == metric
        )
        cases = [when(value <= upper_bound, band + 1) for band, upper_bound in bounds]
        return coalesce(*cases, lit(num_bands))

    return df.withColumns(
        {
            name: build_score(i, value)
            for i, (name, value) in enumerate(decimal_cols.items())
        }
    )
