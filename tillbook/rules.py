"""Business rules for classifying payments, channels and special sales lines."""

from dataclasses import dataclass

PRODUCT = "product"
GROOMING = "grooming"
APP = "app"

# Column name suffix for each channel in wide tables that combine the channels.
CHANNEL_SUFFIXES = {PRODUCT: "_p", GROOMING: "_g", APP: "_app"}

# Adjustments are reported separately and never subtracted from sales.
ADJUSTMENTS = ("loyalty", "discount", "refunds")
MEASURES = ("total", *ADJUSTMENTS)

CANCELLED_STATUS = "Cancelled"
CATEGORY_PATH_SEPARATOR = " / "


@dataclass(frozen=True)
class SalesRules:
    """Keywords used to classify lines for reporting. All matching is case-sensitive.

    Attributes:
        payment_bases: Base payment types to match in the journal name, in order of precedence.
        payment_subtypes: Delivery apps and schemes to match in it, in order of precedence.
        shop_payment_types: In-store payment types. Goods paid for any other way are app sales.
        grooming_category: Category that assigns a line to the grooming channel.
        excluded_product_words: Product name substrings that exclude a line from sales.
        excluded_category_words: Category substrings that exclude a line from sales.
        loyalty_product_word: Product name keyword that identifies a loyalty point redemption.
        loyalty_category_word: Category keyword that identifies a loyalty point redemption.
    """

    payment_bases: tuple[str, ...] = ("Credit", "Cash", "Card")
    payment_subtypes: tuple[str, ...] = (
        "Talabat",
        "Insta",
        "Carriage",
        "Baqalaat",
        "BEC",
        "Jebly",
        "PKG",
        "HOMIEZ",
        "Note",
        "Henlo",
        "Feehla",
        "Dalooni",
    )
    shop_payment_types: tuple[str, ...] = ("Cash", "Card", "Credit|Note")
    grooming_category: str = "Grooming Service"
    excluded_product_words: tuple[str, ...] = ("Gift-Coupon",)
    excluded_category_words: tuple[str, ...] = ("Service-Bathclub",)
    loyalty_product_word: str = "Loyalty"
    loyalty_category_word: str = "Discount"

    def __post_init__(self) -> None:
        # Keyword lists often come from JSON; convert them to tuples to keep the rules hashable.
        for name, value in list(vars(self).items()):
            if isinstance(value, list):
                object.__setattr__(self, name, tuple(value))


DEFAULT_RULES = SalesRules()
