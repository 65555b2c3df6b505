"""Convert the sparse text export into typed rows with order fields forward-filled.

The export only populates an order's till, date, customer, etc. on its first row. Step order
matters: rows without a subtotal are dropped first so that their values are not propagated.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillbook.functions.numbers import read_amount, read_whole_number
from tillbook.operators.columns import with_columns_no_inline
from tillbook.operators.ordered import ID_BLOCK_BITS, Ordering, forward_fill
from tillbook.sources.schemas import EXPORT_COLUMNS
from tillbook.sources.tables import require_export_columns

LINE_NUMERIC_COLUMNS = (
    "unit_price",
    "quantity",
    "discount_pct",
    "discount_fixed",
    "subtotal",
)
NUMERIC_COLUMNS = ("order_total", *LINE_NUMERIC_COLUMNS)
FORWARD_FILL_COLUMNS = tuple(
    name for name in EXPORT_COLUMNS if name not in LINE_NUMERIC_COLUMNS
)


def clean_export(
    export: DataFrame,
    ordering: Ordering | None = None,
    *,
    readings: Mapping[str, Column] | None = None,
    marks: Sequence[str] = (),
) -> DataFrame:
    """Drop rows without a subtotal, forward-fill the rest and parse the numeric columns.

    Args:
        export: Raw rows. Columns outside the export schema are passed through.
        ordering: Row ordering; defaults to a global ordering by ``row_id``.
        readings: Derived columns, each based on one forward-filled field and null exactly when
            that field is null. They are computed before the fill and filled alongside their
            source, so a query that only needs them does not shuffle the raw text.
        marks: Extra columns of ``export`` to forward-fill, including from rows without a subtotal.
    """
    require_export_columns(export)
    readings = dict(readings or {})
    df = (
        _nullify_rows_without_subtotal(export)
        if marks
        else drop_rows_without_subtotal(export)
    )
    ordering = ordering or Ordering.by_id("row_id")
    filled_df = forward_fill_fields(
        df.withColumns(readings), ordering, also=[*readings, *marks]
    )
    return parse_numbers(
        zero_missing_numbers(
            drop_rows_without_subtotal(filled_df) if marks else filled_df
        )
    )


def _nullify_rows_without_subtotal(export: DataFrame) -> DataFrame:
    """Keep rows without a subtotal, but null their export fields so they are not propagated."""
    return export.withColumns(
        {
            name: expr(f"if(subtotal IS NULL, NULL, {name})")
            for name in FORWARD_FILL_COLUMNS
        }
    )


def drop_rows_without_subtotal(export: DataFrame) -> DataFrame:
    """Drop rows with a null subtotal: remarks and rows that only list an extra payment journal."""
    return export.filter("subtotal IS NOT NULL")


def zero_missing_numbers(df: DataFrame) -> DataFrame:
    """Fill null prices, quantities and discounts with 0; these must not be forward-filled."""
    return df.fillna("0", subset=list(LINE_NUMERIC_COLUMNS))


def forward_fill_fields(
    df: DataFrame, ordering: Ordering | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each order and product field independently, ignoring order boundaries."""
    return forward_fill(
        df, [*FORWARD_FILL_COLUMNS, *also], ordering or Ordering.by_id("row_id")
    )


def parse_numbers(df: DataFrame, *, whole_units: bool = True) -> DataFrame:
    """Parse the six numeric columns as decimals; invalid values become null.

    The report counts whole units only; pass ``whole_units=False`` to keep fractional quantities.
    """
    parsed_cols = {name: exact_number(name) for name in LINE_NUMERIC_COLUMNS}
    if whole_units:
        parsed_cols["quantity"] = whole_quantity()
    return with_columns_no_inline(df, parsed_cols).withColumn(
        "order_total", exact_number("order_total")
    )


@cache
def exact_number(name: str) -> Column:
    """Parse a string column as a decimal amount. Cached because the expression is large."""
    return read_amount(col(name))


@cache
def whole_quantity() -> Column:
    """Parse the ``quantity`` column as whole units."""
    return read_whole_number(col("quantity"))


def get_forward_fill_state(
    export: DataFrame, columns: Sequence[str], last_row_id: int
) -> dict[str, str]:
    """Return each column's last non-null value, if any, for forward-filling subsequent rows.

    These are almost always in the last block of rows, so a full scan only runs if one is missing.
    """
    df = drop_rows_without_subtotal(export)
    last_value_exprs = [
        f"max_by({name}, if({name} IS NULL, NULL, row_id))" for name in columns
    ]
    in_last_block = col("row_id") >= last_row_id - last_row_id % 2**ID_BLOCK_BITS
    values = df.filter(in_last_block).selectExpr(*last_value_exprs).first()
    if None in tuple(values):
        values = df.selectExpr(*last_value_exprs).first()
    return {name: value for name, value in zip(columns, values) if value is not None}
