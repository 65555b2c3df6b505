"""Lay out DataFrame columns on a spreadsheet grid, in long format with one row per cell."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillbook.operators.columns import ensure_columns, quoted

_CELLS_TYPE = (
    "array<struct<row_idx: int, col_idx: int, num_value: double, text_value: string>>"
)


@dataclass(frozen=True)
class Block:
    """Adjacent sheet columns whose top-left cell is at the 1-based ``row`` and ``column``.

    If ``header`` is set, the headings occupy the first row and the values start below it.
    """

    row: int
    column: int
    columns: Sequence[str]
    header: bool = False

    def __post_init__(self) -> None:
        if self.row < 1 or self.column < 1:
            raise ValueError("sheet rows and columns are counted from 1")


def number_sheet_rows(
    df: DataFrame, sheet_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``row_offset``, the 0-based position of each row within its sheet."""
    window = Window.partitionBy(*sheet_by).orderBy(order_by)
    return df.withColumn("row_offset", row_number().over(window) - 1)


def layout_cells(
    df: DataFrame,
    blocks: Sequence[Block],
    sheet_by: Sequence[str],
    order_by: str,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per cell: sheet keys, ``row_idx``, ``col_idx``, ``num_value``, ``text_value``.

    Numeric columns populate ``num_value`` and all others ``text_value``. Missing columns are filled
    with zeros. ``headings`` overrides a column's header text, which defaults to its name.

    Raises:
        ValueError: If two blocks use the same sheet column.
    """
    placements = [
        (block, block.column + offset, name)
        for block in blocks
        for offset, name in enumerate(block.columns)
    ]
    if len({column for _, column, _ in placements}) < len(placements):
        raise ValueError("two blocks of the layout claim the same sheet column")

    padded_df = ensure_columns(df, [name for _, _, name in placements])
    numeric_cols = {
        f.name.lower() for f in padded_df.schema if isinstance(f.dataType, NumericType)
    }
    body = [
        _value_cell(
            block.row + block.header, column, name, name.lower() in numeric_cols
        )
        for block, column, name in placements
    ]
    header = [
        _heading_cell(block.row, column, (headings or {}).get(name, name))
        for block, column, name in placements
        if block.header
    ]
    header_cells = when(col("row_offset") == 0, _cell_array(header)).otherwise(
        _cell_array([])
    )
    return number_sheet_rows(padded_df, sheet_by, order_by).select(
        *sheet_by, inline(concat(header_cells, _cell_array(body)))
    )


def _value_cell(first_row: int, column: int, name: str, is_numeric: bool) -> Column:
    number, text = (quoted(name), "NULL") if is_numeric else ("NULL", quoted(name))
    return expr(
        f"named_struct('row_idx', {first_row} + row_offset, 'col_idx', {column},"
        f" 'num_value', double({number}), 'text_value', string({text}))"
    )


def _heading_cell(row: int, column: int, heading: str) -> Column:
    return struct(lit(row), lit(column), lit(None), lit(heading))


def _cell_array(cells: Sequence[Column]) -> Column:
    return array(*cells).cast(_CELLS_TYPE)
