"""Customer churn (lapse) prediction and segmentation models."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_or,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from tillbook.operators.calendar import Period
from tillbook.operators.sizing import repartition_for_compute
from tillbook.plans.orders import latest_headers, with_line_totals
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.storage.scratch import materialize

# Lapse model features: a customer's order frequency, recency and tenure as of a cutoff date.
_LAPSE_FEATURES = (
    "ln(orders)",
    "ln(silent_days)",
    "ln(known_days)",
    "log1p(recent_orders)",
    "log1p(silent_days * orders / known_days)",
    "silent_days / known_days",
)
_RECENT_DAYS = 180


def lapse_risk(orders: DataFrame, horizon: Period) -> DataFrame:
    """Predict each existing customer's ``risk`` of not buying during ``horizon``.

    A logistic regression is trained on the preceding period of equal length, where the outcome is
    known. Orders on or after the first day of the horizon never leak into the prediction. The
    actual outcome is returned as ``lapsed``.
    """
    visits = materialize(orders.groupBy("customer", "date").count())
    duration = horizon.last - horizon.first + dt.timedelta(days=1)
    train_period = Period(horizon.first - duration, horizon.last - duration)
    risk = _fit_risk(
        materialize(_build_customer_histories(visits, train_period)), duration.days
    )
    return _build_customer_histories(visits, horizon).select(
        "customer",
        F.col("orders").alias("prior_orders"),
        "lapsed",
        F.round(risk, 6).alias("risk"),
    )


def _build_customer_histories(visits: DataFrame, horizon: Period) -> DataFrame:
    """Aggregate each customer's orders before ``horizon`` and label whether they lapsed in it."""
    age_days = datediff(horizon.bounds()[0], "date")
    return (
        visits.withColumn("age", when(age_days > 0, age_days))
        .groupBy("customer")
        .agg(
            expr("sum(if(age IS NULL, 0, count)) AS orders"),
            expr(f"sum(if(age <= {_RECENT_DAYS}, count, 0)) AS recent_orders"),
            F.min("age").alias("silent_days"),
            F.max("age").alias("known_days"),
            (~bool_or(horizon.holds(F.col("date")))).alias("lapsed"),
        )
        .filter("orders > 0")
    )


def _fit_risk(histories: DataFrame, horizon_days: int) -> Column:
    """Fit the model and return a lapse probability column for :func:`_build_customer_histories`."""
    total_count, lapsed_count = histories.agg(count("*"), count_if("lapsed")).first()
    if lapsed_count in (0, total_count):
        # Training needs both classes; use the Poisson probability of no orders at the customer's rate.
        return expr(f"exp(-orders * {horizon_days} / (known_days + {_RECENT_DAYS}))")
    features = [expr(feature) for feature in _LAPSE_FEATURES]
    train_df = histories.select(
        array_to_vector(array(*features)).alias("features"),
        expr("double(lapsed) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def buying_habits(export: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Compute each customer's order count and shares of grooming and discounted lines."""
    counts = {
        "grooming": count_if(F.col("product_category") == rules.grooming_category),
        "discounted": count_if(F.col("discount_pct") > 0),
    }
    shares = [expr(f"sum({name}) / sum(line_count) AS {name}_share") for name in counts]
    return (
        with_line_totals(latest_headers(export, "customer"), export, counts)
        .filter("line_count > 0")
        .groupBy("customer")
        .agg(count("*").alias("order_count"), *shares)
    )


def segment_customers(
    habits: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign a ``segment`` using k-means on standardised features; segment 1 buys least often.

    Many customers have identical features, so points are deduplicated and weighted by count.
    """
    habits = materialize(habits)
    raw_features = [
        ln("order_count"),
        F.col("grooming_share"),
        F.col("discounted_share"),
    ]
    features = _standardise_features(habits, raw_features)
    centres = _fit_cluster_centres(
        habits.groupBy(array(*features).alias("point")).count(), num_segments, seed
    )
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centre))
            for centre in sorted(centres)
        )
    ).cast("array<double>")
    nearest_cluster = array_position(distances, array_min(distances))
    return habits.withColumn("segment", nearest_cluster.cast("int"))


def _fit_cluster_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return [row.point for row in first_points]
    # Seeded initialization depends on data layout, so partition and sort by value for determinism.
    train_df = (
        repartition_for_compute(points, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    # Each initialization step finds at least one new centre, even with very few points.
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, weightCol="count", maxIter=30, tol=0.01
    )
    return [centre.tolist() for centre in kmeans.fit(train_df).clusterCenters()]


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``; constant features become 0."""
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, stats)
    ]
