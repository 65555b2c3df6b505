"""Classify cleaned rows as excluded, rejected or reportable sales lines."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    ifnull,
    lit,
    substring,
    unix_date,
    when,
)

from tillbook.functions import sales
from tillbook.functions.dates import leading_date
from tillbook.operators.ordered import Ordering
from tillbook.operators.sizing import bloom_prefilter
from tillbook.plans.cleaning import LINE_NUMERIC_COLUMNS, clean_export
from tillbook.rules import DEFAULT_RULES, MEASURES, SalesRules

# Exclusion reasons: the report omits gift coupon and subscription sales.
GIFT_COUPON = "gift_coupon"
BATHCLUB = "bathclub"

# Rejection reasons, in order of precedence. Strict mode only tolerates the last one.
BAD_NUMBER = "bad_number"
MISSING_FIELD = "missing_field"
BAD_DATE = "bad_date"
MISSING_KEY = "missing_key"

# Forward-filled fields that a row's classification, keys and measures depend on.
CLASSIFICATION_FIELDS = (
    "pos_name",
    "order_date",
    "salesperson",
    "journal",
    "product_name",
    "product_category",
)

# Bit flags for keyword matches in a product's name or category.
_EXCLUDED, _LOYALTY, _GROOMING = 1, 2, 4
# Invalid order dates must be forward-filled like valid ones, so they need a non-null sentinel.
_INVALID_DAY_SENTINEL = -(2**31)

IS_REPORTABLE = "exclusion IS NULL AND reason IS NULL"

LINE_COLUMNS = (
    "row_id",
    "external_id",
    "pos_name",
    "salesperson",
    "journal",
    "product_name",
    "product_category",
    "unit_price",
    "quantity",
    "discount_pct",
    "discount_fixed",
    "branch",
    "date",
    "payment_type",
    "channel",
    *MEASURES,
)


def classify_export(
    export: DataFrame,
    rules: SalesRules = DEFAULT_RULES,
    ordering: Ordering | None = None,
    marks: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`clean_export` and add each row's classification, report keys and measures.

    At most one of ``exclusion`` and ``reason`` is set; a row with neither is a sales line. The
    keys are ``branch``, ``date``, ``year_month``, ``payment_type``, ``channel`` and ``sale_type``.
    The measures are ``total`` and those of :func:`tillbook.functions.sales.line_adjustments`.
    """
    cleaned_df = clean_export(
        export, ordering, readings=_compact_field_columns(rules), marks=marks
    )
    classified_df = cleaned_df.withColumns(_classification_columns(rules))
    return classified_df.drop("_day", "_name_words", "_category_words")


def sales_lines(export: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return the reportable lines of a raw export, including cancelled and duplicate orders."""
    return classify_export(export, rules).filter(IS_REPORTABLE)


def rejected_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return classified_df.filter("reason IS NOT NULL")


def with_raw_text(rejected_df: DataFrame, export: DataFrame) -> DataFrame:
    """Return the raw export row and rejection ``reason`` for each rejected row.

    The raw text is joined back afterwards to avoid carrying it through the forward fill. The export
    is Bloom-filtered at the scan, so the join shuffles little more than the rejected rows.
    """
    return bloom_prefilter(export, rejected_df, "row_id").join(
        rejected_df.select("row_id", "reason"), "row_id"
    )


def is_excluded_product(rules: SalesRules = DEFAULT_RULES) -> Column:
    """Check whether the product name contains an exclusion keyword; null if the name is null."""
    return sales.contains_any(col("product_name"), rules.excluded_product_words)


def is_excluded_category(rules: SalesRules = DEFAULT_RULES) -> Column:
    """Check whether the category contains an exclusion keyword; null if the category is null."""
    return sales.contains_any(col("product_category"), rules.excluded_category_words)


@cache
def _compact_field_columns(rules: SalesRules) -> dict[str, Column]:
    """Derive compact columns holding only what the report needs from each forward-filled field."""
    name = col("product_name")
    category = col("product_category")
    order_date = col("order_date")
    journal = col("journal")

    def to_bitmask(flags: dict[int, Column]) -> Column:
        return sum(when(cond, bit).otherwise(0) for bit, cond in flags.items())

    name_flags = {
        _EXCLUDED: is_excluded_product(rules),
        _LOYALTY: name.contains(rules.loyalty_product_word),
    }
    category_flags = {
        _EXCLUDED: is_excluded_category(rules),
        _LOYALTY: category.contains(rules.loyalty_category_word),
        _GROOMING: category == rules.grooming_category,
    }
    epoch_day = ifnull(unix_date(leading_date(order_date)), lit(_INVALID_DAY_SENTINEL))
    return {
        "branch": sales.branch_of(col("pos_name")),
        "year_month": substring(order_date, 1, 7),
        "payment_type": when(
            journal.isNotNull(), sales.parse_payment_type(journal, rules)
        ),
        "_day": when(order_date.isNotNull(), epoch_day),
        "_name_words": when(name.isNotNull(), to_bitmask(name_flags)),
        "_category_words": when(category.isNotNull(), to_bitmask(category_flags)),
    }


@cache
def _classification_columns(rules: SalesRules) -> dict[str, Column]:
    def any_null(*columns: str) -> Column:
        return expr(" OR ".join(f"{name} IS NULL" for name in columns))

    def has_flag(mask_col: str, bit: int) -> Column:
        return expr(f"({mask_col} & {bit}) <=> {bit}")

    is_coupon = has_flag("_name_words", _EXCLUDED)
    is_bathclub = has_flag("_category_words", _EXCLUDED)
    redeems_points = has_flag("_name_words", _LOYALTY) & has_flag(
        "_category_words", _LOYALTY
    )
    has_valid_date = col("_day") != _INVALID_DAY_SENTINEL
    reason = (
        when(is_coupon | is_bathclub, None)
        .when(any_null(*LINE_NUMERIC_COLUMNS), BAD_NUMBER)
        .when(
            any_null("_name_words", "_category_words", "_day", "payment_type"),
            MISSING_FIELD,
        )
        .when(~has_valid_date, BAD_DATE)
        .when(any_null("branch", "salesperson"), MISSING_KEY)
    )
    payment_type = col("payment_type")
    channel = sales.classify_channel(
        has_flag("_category_words", _GROOMING), payment_type, rules
    )
    return {
        "exclusion": when(is_coupon, GIFT_COUPON).when(is_bathclub, BATHCLUB),
        "reason": reason,
        "date": when(has_valid_date, date_from_unix_date("_day")),
        "year_month": when(has_valid_date, col("year_month")),
        "channel": channel,
        "sale_type": sales.classify_sale_type(channel, payment_type),
        "total": col("subtotal"),
        **sales.line_adjustments(redeems_points),
    }
