"""Sessionization and range joins on wall-clock time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    struct,
    xxhash64,
)

from tillbook.functions.dates import time_slot
from tillbook.operators.columns import sums
from tillbook.operators.sizing import broadcast_if_small
from tillbook.storage.scratch import materialize

# A key with at most this many anchors and events yields at most 16 join pairs per input row.
_MAX_JOIN_ROWS = 64


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap_minutes: int
) -> DataFrame:
    """Merge each key's spans that are at most ``gap_minutes`` apart, summing all other columns.

    A single event is a zero-length span. Spans that start in the same ``gap_minutes`` time slot
    always merge, so they are pre-aggregated before the shuffle. A window partition therefore holds
    one row per time slot, even for a hot key.
    """
    measures = [name for name in spans.columns if name not in (*keys, start, end)]
    aggregates = [F.min(start).alias(start), F.max(end).alias(end), *sums(measures)]
    window = Window.partitionBy(*keys).orderBy(start)
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = col(start) > max_prev_end + make_dt_interval(mins=lit(gap_minutes))
    return (
        spans.groupBy(*keys, time_slot(col(start), gap_minutes).alias("_slot"))
        .agg(*aggregates)
        .withColumn("_starts_anew", is_new_span)
        .withColumn("_span", count_if("_starts_anew").over(window))
        .groupBy(*keys, "_span")
        .agg(*aggregates)
        .drop("_span")
    )


def sum_next_24_hours(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Sum the events from each anchor's time to 24 hours later, inclusive at both ends.

    Both inputs have the key columns, with matching types, and a ``time``; anchor times are whole
    seconds, and events have an ``amount``. The result has one row per distinct anchor with a match:
    the keys, ``time``, its ``keep`` columns, ``event_count``, ``amount`` and ``first_event``.

    Keys with few rows use a range join. Hot keys use running totals instead, so the cost stays
    linear in the row count. Both inputs are read multiple times.
    """
    key_hash = xxhash64(*keys)
    all_keys = anchors.select(*keys).union(events.select(*keys))
    key_counts = all_keys.groupBy(key_hash.alias("_crowded")).count()
    hot_keys = materialize(
        key_counts.filter(col("count") > _MAX_JOIN_ROWS).select("_crowded")
    )
    if hot_keys.isEmpty():
        return _sum_by_range_join(anchors, events, keys, keep)

    def filter_inputs(join_type: str) -> list[DataFrame]:
        lookup = broadcast_if_small(hot_keys)
        is_hot_key = key_hash == col("_crowded")
        return [df.join(lookup, is_hot_key, join_type) for df in (anchors, events)]

    hot_anchors, hot_events = filter_inputs("left_semi")
    hot_totals = _sum_by_running_totals(hot_anchors, hot_events, keys)
    if keep:
        join_key = struct(*keys, "time").alias("_start")
        anchor_attrs = hot_anchors.select(join_key, *keep).distinct()
        hot_totals = (
            hot_totals.select("*", join_key).join(anchor_attrs, "_start").drop("_start")
        )
    return _sum_by_range_join(*filter_inputs("left_anti"), keys, keep).unionByName(
        hot_totals
    )


def _sum_by_range_join(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    # Wrapping the join key in a struct makes the join null-safe. Its hash is faster to sort by.
    key = {"_hash": xxhash64(*keys), "_key": struct(*keys)}
    anchor_df = (
        anchors.withColumns(key)
        .select(*key, "time", *keep)
        .repartition(*key)
        .distinct()
    )
    event_df = events.withColumns(key).select(
        *key, col("time").alias("event_time"), "amount"
    )
    return (
        anchor_df.join(event_df, list(key))
        .filter("event_time BETWEEN time AND time + INTERVAL 24 HOURS")
        .groupBy(*key, "time", *keep)
        .agg(
            count("*").alias("event_count"),
            *sums(["amount"]),
            F.min("event_time").alias("first_event"),
        )
        .select("_key.*", "time", *keep, "event_count", "amount", "first_event")
    )


def _sum_by_running_totals(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the 24-hour totals without joining anchors to events.

    An anchor's range covers the rest of its own day and the next day up to the same time, so two
    running totals serve all anchors of a day. Events are pre-aggregated by second, which bounds
    the size of a window partition by the seconds in a day.
    """
    anchor_points = (
        anchors.select(*keys, "time")
        .distinct()
        .select(*keys, "time", *_day_and_tick("time"))
    )
    event_points = events.groupBy(*keys, *_day_and_tick("time")).agg(
        count("*").alias("event_count"),
        F.sum("amount").alias("amount"),
        F.min("time").alias("first_event"),
    )
    window = Window.partitionBy(*keys, "day", "is_next_day").orderBy("tick")
    return (
        anchor_points.unionByName(event_points, allowMissingColumns=True)
        .withColumn("is_next_day", expr("explode(array(false, true))"))
        .withColumns(
            {
                "day": expr("if(is_next_day AND time IS NULL, date_sub(day, 1), day)"),
                "tick": expr("if(is_next_day, tick, -tick)"),
            }
        )
        .select(
            *keys,
            "time",
            F.sum("event_count").over(window).alias("event_count"),
            F.sum("amount").over(window).alias("amount"),
            F.min("first_event").over(window).alias("first_event"),
        )
        .filter("time IS NOT NULL AND event_count > 0")
        .groupBy(*keys, "time")
        .agg(
            *sums(["event_count", "amount"]), F.min("first_event").alias("first_event")
        )
    )


def _day_and_tick(time: str) -> tuple[Column, Column]:
    """Split a timestamp into its day and an intraday tick: even on whole seconds, odd otherwise."""
    second = f"hour({time}) * 3600 + minute({time}) * 60 + second({time})"
    has_fraction = f"int(extract(SECOND FROM {time}) > second({time}))"
    return expr(f"date({time}) AS day"), expr(
        f"2 * ({second}) + {has_fraction} AS tick"
    )
