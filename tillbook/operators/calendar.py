"""Calendar periods and gap-filled daily time series."""

import datetime as dt
import re
from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    ifnull,
    lead,
    row_number,
    when,
)

from tillbook.functions.dates import date_range
from tillbook.operators.columns import quoted


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def rest_of_month(cls, day: dt.date | str) -> "Period":
        """Return the period from ``day`` to the end of its month."""
        first = dt.date.fromisoformat(day) if isinstance(day, str) else day
        return cls(first, first.replace(day=monthrange(first.year, first.month)[1]))

    @classmethod
    def month(cls, year_month: str) -> "Period":
        """Return the period covering a month given as ``YYYY-MM``."""
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", year_month):
            raise ValueError(f"a month is written YYYY-MM, not {year_month!r}")
        return cls.rest_of_month(f"{year_month}-01")

    @classmethod
    def month_range(cls, first_month: str, last_month: str) -> "Period":
        """Return the period from ``first_month`` to ``last_month``, inclusive."""
        return cls(cls.month(first_month).first, cls.month(last_month).last)

    def month_keys(self) -> list[str]:
        """Return the months that overlap the period, as ``YYYY-MM``."""
        start, stop = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(start, stop + 1)
        ]

    def bounds(self) -> tuple[Column, Column]:
        """Return the first and last day as date literals."""
        return expr(f"DATE '{self.first}'"), expr(f"DATE '{self.last}'")

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` falls within the period."""
        return day.between(*self.bounds())


def daily_series(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], period: Period
) -> DataFrame:
    """Aggregate by ``keys`` and ``date``, with a row per series for every day of the period.

    A series with rows only outside the period is still included. Out-of-period rows collapse into
    one null-date group per series, so the input is read once and the shuffle stays small.
    """
    date = col("date")
    daily = df.groupBy(*keys, when(period.holds(date), date).alias("date")).agg(
        *aggregates
    )
    return fill_calendar(daily, keys, *period.bounds())


def fill_calendar(
    daily: DataFrame, keys: Sequence[str], first_day: Column, last_day: Column
) -> DataFrame:
    """Add a zero-filled row, flagged ``is_gap``, for each day missing from a series.

    ``daily`` has at most one row per series and ``date``, and all its other columns are numeric.
    Dates lie within the bounds, which may vary by series. A row with a null date is only a
    placeholder for its series. Each row generates the missing days up to the next row, so no
    join is needed and a window partition is bounded by the number of days in the calendar.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    start = when(row_number().over(window) == 1, first_day).otherwise(col("date"))
    stop = ifnull(date_sub(lead("date").over(window), 1), last_day)
    measures = [quoted(name) for name in daily.columns if name not in (*keys, "date")]
    return (
        daily.withColumns({"_start": start, "_stop": stop})
        .withColumn("_day", explode(date_range(col("_start"), col("_stop"))))
        .selectExpr(
            *map(quoted, keys),
            "_day AS date",
            "NOT date <=> _day AS is_gap",
            *(f"if(date <=> _day, {name}, 0) AS {name}" for name in measures),
        )
    )
