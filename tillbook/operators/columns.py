"""Column-level DataFrame helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, ifnull, lit, when
from pyspark.sql.types import DecimalType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sums(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name and defaulting to 0.

    Zeros are skipped: most adjustments are 0, and high-precision decimal addition is slow.
    """
    return [
        expr(f"coalesce(sum({name}) FILTER (WHERE {name} != 0), 0) AS {name}")
        for name in map(quoted, names)
    ]


def sum_where(condition: Column, name: str) -> Column:
    """Sum a column over the rows that match ``condition``, returning 0 if none match."""
    return ifnull(F.sum(when(condition, expr(quoted(name)))), lit(0))


def row_sum(names: Iterable[str]) -> Column:
    """Return the exact row-wise sum of the named columns, or 0 if no columns are given."""
    amounts = ["0", *map(quoted, names)]
    return expr(
        f"""reduce(cast(array({", ".join(amounts)}) AS array<decimal(37,3)>),
        cast(0 AS decimal(37,3)), (total, amount) -> cast(total + amount AS decimal(37,3)))"""
    )


def zero_fill(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the named columns. Unlike ``fillna``, fail on an unknown column."""
    return df.withColumns(
        {name: expr(f"coalesce({quoted(name)}, 0)") for name in names}
    )


def ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any of the named columns that are missing, filled with zeros."""
    existing = {name.lower() for name in df.columns}
    return df.withColumns(
        {name: lit(0.0) for name in names if name.lower() not in existing}
    )


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without inlining expensive expressions into later filters.

    Predicate pushdown copies a projected expression into every filter that references it. The
    optimizer does not inline generator output, so these columns are evaluated once per row.
    """
    computed = df.withColumns(dict(columns))
    other_cols = [quoted(name) for name in computed.columns if name not in columns]
    generator = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return computed.selectExpr(*other_cols, generator).selectExpr(
        *map(quoted, computed.columns)
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. This is the last step before a result is returned."""
    return df.selectExpr(
        *(
            (
                f"cast({quoted(field.name)} AS double) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
