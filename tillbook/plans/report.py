"""The daily sales report: sales per branch and day of a period, by channel and payment type."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct, when

from tillbook.operators.calendar import Period, daily_series
from tillbook.operators.columns import row_sum, sum_where, sums
from tillbook.operators.layout import Block, layout_cells
from tillbook.operators.reshape import label_columns
from tillbook.plans import totals
from tillbook.rules import (
    ADJUSTMENTS,
    APP,
    CHANNEL_SUFFIXES,
    DEFAULT_RULES,
    GROOMING,
    MEASURES,
    PRODUCT,
    SalesRules,
)
from tillbook.storage.scratch import materialize

APP_TOTAL = "app_total"
APP_SHOWN = "app_shown"

# Layout placeholder for the app sales columns, which depend on the data.
APP_COLUMNS = "app_*"

# Positions of the date, product, grooming and app columns in the company's sheet.
FIXED_BLOCKS = (
    Block(4, 1, ("date",)),
    Block(
        4,
        4,
        ("cash_p", "card_p", "credit_note_p", "loyalty_p", "discount_p", "refunds_p"),
    ),
    Block(
        4,
        12,
        ("cash_g", "card_g", "credit_note_g", "loyalty_g", "discount_g", "refunds_g"),
    ),
)
APP_BLOCK = Block(3, 26, (APP_COLUMNS, APP_TOTAL), header=True)
APP_TOTAL_HEADING = "Total"
SHEET_LAYOUT = (*FIXED_BLOCKS, APP_BLOCK)


def build_report_digest(classified: DataFrame, period: Period) -> DataFrame:
    """Pre-aggregate everything the report needs from the export in a single pass.

    Rows with a ``reason`` are rejected records, one per ``row_id``; the rest are line aggregates.
    Branches and app columns are derived from the whole export, so lines outside the period are
    kept and aggregated under their group's earliest date. That date, together with the branch and
    salesperson, determines the order of the app columns.
    """
    is_app = col("channel") == APP
    date = col("date")
    return (
        classified.filter("exclusion IS NULL")
        .groupBy(
            "branch",
            "channel",
            "payment_type",
            "reason",
            when(period.holds(date), date).alias("day_of_period"),
            when(is_app, col("salesperson")).alias("salesperson"),
            expr("if(reason IS NULL, NULL, row_id)").alias("row_id"),
        )
        .agg(F.min(date).alias("date"), *sums(MEASURES))
        .drop("day_of_period")
    )


def payment_types_first_seen(sales: DataFrame) -> DataFrame:
    """Rank each channel's payment types by their minimum (date, branch, salesperson)."""
    first_seen_window = Window.partitionBy("channel").orderBy("first", "payment_type")
    return (
        sales.select("channel", "payment_type", "date", "branch", "salesperson")
        .distinct()
        .groupBy("channel", "payment_type")
        .agg(F.min(struct("date", "branch", "salesperson")).alias("first"))
        .withColumn("position", row_number().over(first_seen_window))
        .selectExpr(
            "channel",
            "payment_type",
            "position",
            *(
                f"first.{name} AS first_{name}"
                for name in ("date", "branch", "salesperson")
            ),
        )
    )


def app_payment_types(sales: DataFrame) -> DataFrame:
    """Return the app payment types with their position among the sheet's app columns."""
    return payment_types_first_seen(sales.filter(col("channel") == APP)).drop("channel")


def counter_columns(
    rules: SalesRules, zeroed: Collection[str] = ()
) -> dict[str, Column]:
    """Return the aggregate expressions for the sheet's product and grooming blocks."""
    return {
        **totals.counter_sales(PRODUCT, rules, zeroed),
        **totals.channel_sums(PRODUCT, ADJUSTMENTS),
        **totals.counter_sales(GROOMING, rules, zeroed),
        **totals.channel_sums(GROOMING, ADJUSTMENTS),
    }


def app_total() -> Column:
    """Return the aggregate expression for total app sales."""
    return sum_where(col("channel") == APP, "total")


class DailyReport:
    """Daily sales report for a period, available as a summary, a full table or sheet cells.

    Args:
        sales: The materialized aggregates from :func:`build_report_digest`, or all export lines.
        period: The dates to report. Every branch gets a row for each, even without sales.
        rules: The rules used to build the lines.
        branch: Report only this branch, even if it has no lines.
        legacy: Reproduce the zeros output by the legacy spreadsheet tool: for a counter payment
            type unless both product and grooming sales use it, and for an app payment type that
            grooming also uses. Use this only to match previously issued sheets.
    """

    def __init__(
        self,
        sales: DataFrame,
        period: Period,
        rules: SalesRules = DEFAULT_RULES,
        *,
        branch: str | None = None,
        legacy: bool = False,
    ) -> None:
        self._sales = sales
        self._period = period
        self._rules = rules
        self._branch = branch
        self._legacy = legacy

    def summary(self) -> DataFrame:
        """Return one row per branch and day, with a schema that does not depend on the data.

        Legacy mode appends ``app_shown``, the sum of the app columns.
        """
        app_columns = list(self.app_columns.values())
        daily_sales = self.table()
        if self._legacy:
            daily_sales = daily_sales.withColumn(APP_SHOWN, row_sum(app_columns))
        return daily_sales.drop(*app_columns)

    def table(self) -> DataFrame:
        """Return one row per branch and day, with app payment type columns before ``app_total``."""
        return self._days

    def cells(self, layout: Sequence[Block] = SHEET_LAYOUT) -> DataFrame:
        """Return each branch's sheet as a table of cells."""
        headings = {name: label for label, name in self.app_columns.items()}
        headings[APP_TOTAL] = APP_TOTAL_HEADING
        return layout_cells(
            self.table(), self.blocks(layout), ["branch"], "date", headings
        )

    def blocks(self, layout: Sequence[Block] = SHEET_LAYOUT) -> list[Block]:
        """Return the layout with :data:`APP_COLUMNS` expanded to this export's app columns."""

        def expand_placeholder(block: Block) -> Block:
            names: list[str] = []
            for name in block.columns:
                names.extend(
                    self.app_columns.values() if name == APP_COLUMNS else [name]
                )
            return Block(block.row, block.column, tuple(names), block.header)

        return [expand_placeholder(block) for block in layout]

    @cached_property
    def app_columns(self) -> dict[str, str]:
        """Mapping from app payment type to column name, in sheet order."""
        return label_columns(
            self._payment_types[APP], prefix="app_", reserved=[APP_TOTAL]
        )

    @cached_property
    def _days(self) -> DataFrame:
        # Materialize so that the period is aggregated only once for all output formats.
        app_sales = {
            name: self._app_sales(label) for label, name in self.app_columns.items()
        }
        columns = {**self._counter_columns, **app_sales, APP_TOTAL: app_total()}
        return materialize(self._daily(columns))

    @cached_property
    def _payment_types(self) -> dict[str, list[str]]:
        # Safe to collect: the rules map any number of journals to a few dozen payment types.
        rows = sorted(
            payment_types_first_seen(self._sales).collect(), key=lambda r: r.position
        )
        return {
            channel: [row.payment_type for row in rows if row.channel == channel]
            for channel in CHANNEL_SUFFIXES
        }

    @cached_property
    def _counter_columns(self) -> dict[str, Column]:
        if not self._legacy:
            return counter_columns(self._rules)
        shared = set(self._payment_types[PRODUCT]) & set(self._payment_types[GROOMING])
        return counter_columns(
            self._rules, zeroed=set(self._rules.shop_payment_types) - shared
        )

    def _app_sales(self, payment_type: str) -> Column:
        is_zeroed = self._legacy and payment_type in self._payment_types[GROOMING]
        return totals.sales_paid_by(APP, [] if is_zeroed else [payment_type])

    def _daily(self, columns: dict[str, Column]) -> DataFrame:
        sales = self._sales
        if self._branch is not None:
            # A placeholder row with a null date and amounts ensures the branch gets a daily series.
            placeholder = sales.sparkSession.range(1).select(
                lit(self._branch).alias("branch")
            )
            branch_sales = sales.filter(col("branch") == self._branch)
            sales = branch_sales.unionByName(placeholder, allowMissingColumns=True)
        aggregates = [column.alias(name) for name, column in columns.items()]
        return daily_series(sales, ["branch"], aggregates, self._period).drop("is_gap")
