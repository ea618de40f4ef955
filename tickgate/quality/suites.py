"""Rule suites for bars and their averages, plus stricter rules for audits."""

import operator
from functools import reduce

from pyspark.sql import functions as F

from tickgate.functions.prices import is_finite
from tickgate.functions.times import is_bar_aligned, parse_time
from tickgate.quality import rules
from tickgate.quality.rules import AllowList, Rule
from tickgate.schemas import PRICES

# Symbols tracked by default.
DEFAULT_SYMBOLS = ("TSLA", "MSFT", "GOOGL")

# Bar columns that must not be null.
REQUIRED_COLUMNS = ("symbol", "date", "open", "close")

# Published failure message for each bar check, appended to the failed row count.
FAILURE_MESSAGES = {
    "prices_positive": "rows with non-positive prices found",
    "high_gte_low": "rows where high < low (invalid price range)",
    "valid_symbols": "rows with unexpected stock symbols",
}


def required_columns() -> list[Rule]:
    """Require a non-null symbol, date, open and close."""
    return [rules.not_null(column) for column in REQUIRED_COLUMNS]


def prices_positive() -> Rule:
    """Require all prices to be positive."""
    return rules.positive(
        "prices_positive", PRICES, FAILURE_MESSAGES["prices_positive"]
    )


def high_gte_low() -> Rule:
    """Require ``high`` to be greater than or equal to ``low``."""
    return rules.ordered(
        "high_gte_low", "low", "high", FAILURE_MESSAGES["high_gte_low"]
    )


def valid_symbols(allowed: AllowList) -> Rule:
    """Require the symbol to be in the allow-list. Matching is case- and whitespace-sensitive."""
    return rules.allowed_values(
        "valid_symbols", "symbol", allowed, FAILURE_MESSAGES["valid_symbols"]
    )


def field_rules() -> list[Rule]:
    """Return the six bar checks that need no reference data."""
    return [*required_columns(), prices_positive(), high_gte_low()]


def bar_rules(allowed: AllowList) -> list[Rule]:
    """Return all seven bar checks."""
    return [*field_rules(), valid_symbols(allowed)]


def analytics_rules() -> list[Rule]:
    """Return the three checks on per-symbol averages. An average that rounds to 0.00 fails."""
    return [
        rules.not_null("symbol"),
        rules.positive(
            "avg_close_positive", ["avg_close"], "symbols with avg_close <= 0"
        ),
        rules.positive("avg_open_positive", ["avg_open"], "symbols with avg_open <= 0"),
    ]


def strict_rules() -> list[Rule]:
    """Return checks for data quality issues that :func:`bar_rules` does not catch."""
    timestamp = parse_time(F.col("date"))
    not_finite = reduce(operator.or_, [~is_finite(F.col(price)) for price in PRICES])
    out_of_range = F.expr("open < low OR open > high OR close < low OR close > high")
    return [
        *[rules.not_null(column) for column in ("id", "high", "low")],
        rules.unique("id"),
        rules.row_rule(
            "prices_finite", not_finite, "rows with a NaN or infinite price"
        ),
        rules.row_rule(
            "date_valid", timestamp.isNull(), "rows with an unreadable date"
        ),
        rules.row_rule(
            "date_on_grid", ~is_bar_aligned(timestamp), "rows off the five-minute grid"
        ),
        rules.row_rule(
            "open_close_in_range", out_of_range, "rows opening or closing out of range"
        ),
    ]
