"""Parsing, tiering and display of free-text prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewloom.functions.text import strip

MID_TIER_MIN_PRICE = 15
MID_TIER_MAX_PRICE = 30

# Placeholders that upstream exporters write for a missing price.
_MISSING_PRICE_VALUES = ("", "None", "nan")


def parse_price(price: Column) -> Column:
    """Parse a price's digits and dots as a 32-bit float; null unless the result is positive.

    '$1,299.00' parses to 1299, while a range such as '$5.00 - $7.00' has two dots and yields null.
    """
    amount = F.regexp_replace(price, "[^0-9.]", "").try_cast("float")
    return F.nullif(amount, F.lit(0.0).cast("float"))


def budget_tier(price: Column) -> Column:
    """Bucket a parsed price into 'low', 'mid' or 'high', or 'unknown' if it is null."""
    return (
        F.when(price.isNull(), "unknown")
        .when(price < MID_TIER_MIN_PRICE, "low")
        .when(price <= MID_TIER_MAX_PRICE, "mid")
        .otherwise("high")
    )


def printable_price(price: Column) -> Column:
    """Return the raw price string, or null if it is blank or a placeholder."""
    return F.when(~strip(price).isin(*_MISSING_PRICE_VALUES), price)
