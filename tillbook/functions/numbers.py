"""Numeric parsing for export text and exact arithmetic for monetary amounts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    get,
    lit,
    replace,
    shiftright,
    size,
    substring_index,
    transform,
    when,
)

# Amounts have a scale of 3. The tenth integer digit lets 999999999.9995 round without overflow.
AMOUNT_TYPE = "decimal(13,3)"
MAGNITUDE_LIMIT = 1e9

_DECIMAL_NOTATION = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_PLAIN_NOTATION = r"\A[+-]?+[0-9]{1,9}+(?:\.[0-9]*+)?+\z"
_LEADING_NINE = r"\A[ +\-0.]*+9"


def strip_apostrophes(text: Column) -> Column:
    """Remove the apostrophes that tills add before negative numbers and as thousands separators."""
    return replace(text, lit("'"))


def is_decimal_notation(text: Column) -> Column:
    """Check for ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_NOTATION)


def read_amount(text: Column) -> Column:
    """Parse an export amount, rounding half away from zero to three decimal places.

    Return null unless the text, ignoring apostrophes, is a decimal number below 10^9 in magnitude.
    """

    def cast_to_amount(value: Column) -> Column:
        return value.try_cast(AMOUNT_TYPE)

    return _parse_number(text, plain=cast_to_amount, general=cast_to_amount)


def read_whole_number(text: Column) -> Column:
    """Parse an export number, truncating toward zero (2.5 -> 2, -0.5 -> 0); null if invalid."""
    return _parse_number(
        text,
        plain=lambda value: substring_index(value, ".", 1).try_cast("int"),
        general=lambda value: value.try_cast("decimal(38,28)").try_cast("int"),
    )


def _parse_number(
    text: Column, plain: Callable[[Column], Column], general: Callable[[Column], Column]
) -> Column:
    """Parse plain notation with ``plain``; clean and validate other values for ``general``."""

    def parse_fallback(raw: Column) -> Column:
        cleaned = strip_apostrophes(raw)
        magnitude = F.abs(cleaned.try_cast("double"))
        # As a double, 999999999.99999999 rounds to the limit; the leading digit distinguishes them.
        limit = when(cleaned.rlike(_LEADING_NINE), 2 * MAGNITUDE_LIMIT).otherwise(
            MAGNITUDE_LIMIT
        )
        # Short-circuit tiny values: casting 1e-999999999 to decimal would expand all its digits.
        parsed = when(magnitude < 1e-4, 0).when(magnitude < limit, general(cleaned))
        return when(is_decimal_notation(cleaned), parsed)

    return (
        # Fast path: most discounts are 0 and most quantities are 1, so this halves the parsing.
        when(text.isin("0", "0.0"), 0)
        .when(text.isin("1", "1.0"), 1)
        .when(text.rlike(_PLAIN_NOTATION), plain(text))
        # A higher-order function keeps the rare fallback out of codegen. Inlining it for five
        # columns generates a method so large that the JVM is slow to compile it.
        .otherwise(transform(array(text), parse_fallback)[0])
    )


def read_cell_number(text: Column) -> Column:
    """Parse a manually entered cell as a finite double; null if invalid or it has apostrophes."""
    value = text.try_cast("double")
    return when(is_decimal_notation(text) & (F.abs(value) < float("inf")), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, non-empty array. The result is exact for decimals."""
    count = size(values)
    lower = get(values, shiftright(count - 1, 1))
    upper = get(values, shiftright(count, 1))
    return (lower + upper) * expr("0.5BD")
