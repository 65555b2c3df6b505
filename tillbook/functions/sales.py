"""Business rules that derive report keys and measures from export line fields."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    substring_index,
    when,
)

from tillbook.rules import (
    APP,
    CATEGORY_PATH_SEPARATOR,
    DEFAULT_RULES,
    GROOMING,
    PRODUCT,
    SalesRules,
)


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords), lit(False))


def find_first_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return the first matching keyword in ``keywords`` order, or null if none is in the text."""
    matches = [when(text.contains(keyword), keyword) for keyword in keywords]
    return coalesce(*matches, lit(None).cast("string"))


def branch_of(pos_name: Column) -> Column:
    """Extract the branch from a till name: the text before the first space."""
    return substring_index(pos_name, " ", 1)


def extract_leaf_category(category: Column) -> Column:
    """Return the last segment of a category path such as ``All / Retail / Packaging``."""
    return substring_index(category, CATEGORY_PATH_SEPARATOR, -1)


def parse_payment_type(journal: Column, rules: SalesRules = DEFAULT_RULES) -> Column:
    """Normalize a free-text journal name to ``base|subtype``, ``base``, ``subtype`` or ``''``."""
    return concat_ws(
        "|",
        find_first_keyword(journal, rules.payment_bases),
        find_first_keyword(journal, rules.payment_subtypes),
    )


def classify_channel(
    is_grooming: Column, payment_type: Column, rules: SalesRules = DEFAULT_RULES
) -> Column:
    """Classify a line as grooming (any payment type), product (in-store payment) or else app."""
    return (
        when(is_grooming, GROOMING)
        .when(payment_type.isin(*rules.shop_payment_types), PRODUCT)
        .otherwise(APP)
    )


def classify_sale_type(channel: Column, payment_type: Column) -> Column:
    """Return ``Product``, ``Grooming``, or the payment type for app sales."""
    return (
        when(channel == PRODUCT, "Product")
        .when(channel == GROOMING, "Grooming")
        .otherwise(payment_type)
    )


def line_adjustments(redeems_points: Column) -> dict[str, Column]:
    """Return the loyalty, discount and refund amounts of a cleaned line. Signs are never clamped.

    A line with a negative price is a reduction: ``loyalty`` if it redeems points, otherwise
    ``price_discount``. Any other line with a negative quantity counts toward ``refunds`` at its
    gross value. ``discount`` is the sum of the price, percent and fixed discounts.
    """
    price = col("unit_price")
    quantity = col("quantity")
    # The casts only drop unused precision, so the product retains all eight decimal places.
    gross = (price * quantity).cast("decimal(22,3)")
    discount_rate = expr("cast(discount_pct * 0.01BD as decimal(13,5))")
    is_reduction = price < 0

    def negate_gross_or_zero(condition: Column) -> Column:
        return when(condition, -gross).otherwise(0)

    price_discount = negate_gross_or_zero(is_reduction & ~redeems_points)
    percent_discount = when(col("discount_pct") != 0, gross * discount_rate).otherwise(
        0
    )
    return {
        "loyalty": negate_gross_or_zero(is_reduction & redeems_points),
        "price_discount": price_discount,
        "percent_discount": percent_discount,
        "discount": price_discount + percent_discount + col("discount_fixed"),
        "refunds": negate_gross_or_zero(~is_reduction & (quantity < 0)),
    }
