"""Parse, validate and compare prices. Prices are stored as floats; arithmetic uses doubles."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickgate.schemas import PRICES

# A plain cast would also accept Java-specific literals such as 12f and 0x1p3.
_NUMBER = r"(?i)\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*\z"
_NOT_A_NUMBER = r"(?i)\A\s*[+-]?nan\s*\z"
# The values Spark produces when it reads unquoted JSON NaN and infinities as strings.
_NON_FINITE_LITERALS = ('"NaN"', '"Infinity"', '"-Infinity"')


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a double, or null. Allows a sign, exponent and whitespace."""
    return (
        F.when(text.rlike(_NUMBER), text.try_cast("double"))
        .when(text.rlike(_NOT_A_NUMBER), F.lit(math.nan))
        .when(
            text.isin(*_NON_FINITE_LITERALS),
            F.btrim(text, F.lit('"')).try_cast("double"),
        )
    )


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN, which Spark sorts above infinity. Nulls propagate."""
    return (number > -math.inf) & (number < math.inf)


def has_valid_prices() -> Column:
    """Return whether all four OHLC prices of a bar are finite and positive."""
    return reduce(
        operator.and_, [(F.col(p) > 0) & (F.col(p) < math.inf) for p in PRICES]
    )


def relative_change(start_price: Column, end_price: Column) -> Column:
    """Return the relative change between two positive prices."""
    return end_price.cast("double") / start_price.cast("double") - 1


def bar_range() -> Column:
    """Return a bar's high-low range as a fraction of its close."""
    return (F.col("high").cast("double") - F.col("low").cast("double")) / F.col("close")


def to_cents(amount: Column) -> Column:
    """Round half up to two decimal places, the convention for all published averages."""
    return F.round(amount, 2)
