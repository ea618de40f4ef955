"""Bars as topic messages: their ids, their JSON encoding and its forgiving inverse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.functions.prices import is_finite
from tickgate.functions.text import (
    CORRUPT_RECORD_COLUMN,
    content_uuid,
    has_malformed_string,
    is_json_object,
    parse_json,
)
from tickgate.schemas import PRICES

# The members of a message, in the order in which they are written.
MESSAGE_FIELDS = ("symbol", "date", "open", "high", "low", "close", "id")

# What tells one bar of one response from all others.
DELIVERY_KEY = ("response_id", "fetched_at", "symbol", "date")

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}
# Quotes within a text are escaped, so this can only match a real member.
_QUOTED_NON_FINITE = rf'(,"(?:{"|".join(PRICES)})":)"(NaN|-?Infinity)"'


def random_id() -> Column:
    """A fresh UUID for every row."""
    return F.expr("uuid()")


def delivery_id() -> Column:
    """A UUID for each bar of each response.

    A retried send repeats it, which lets consumers tell a resent message from a refetched bar.
    """
    return content_uuid(*map(F.col, DELIVERY_KEY))


def bar_id() -> Column:
    """A UUID that every version of a bar shares; null without a symbol or date."""
    return content_uuid(F.col("symbol"), F.col("date"))


def encode_bar() -> Column:
    """A bar as one line of JSON in UTF-8, with NaN and infinities as bare words."""
    text = F.to_json(F.struct(*MESSAGE_FIELDS), _JSON_WRITE_OPTIONS)
    unquoted = F.regexp_replace(text, _QUOTED_NON_FINITE, "$1$2")
    all_numbers = is_finite(sum(F.col(price) for price in PRICES))
    return F.when(all_numbers, text).otherwise(unquoted).cast("binary").alias("value")


def decode(messages: DataFrame, schema: str = schemas.BAR_SCHEMA) -> DataFrame:
    """Add the bar fields to each message. What can't be read is null; nothing fails."""
    bar = parse_json(
        F.col("value").cast("string"), f"{schema}, {CORRUPT_RECORD_COLUMN} string"
    )
    # The parser reads on after a broken string as it does after a mistyped field.
    sound = F.filter(
        F.array(bar), lambda read: ~has_malformed_string(read[CORRUPT_RECORD_COLUMN])
    )
    # As a generator, the parse isn't repeated for each later filter on a field.
    return messages.select("*", F.inline_outer(sound)).drop(CORRUPT_RECORD_COLUMN)


def decode_bars(messages: DataFrame) -> DataFrame:
    """The decoded messages that have a symbol, which are those that go on to the checks."""
    return decode(messages).filter(F.col("symbol").isNotNull()).drop("value")


def dead_letters(messages: DataFrame) -> DataFrame:
    """The messages that :func:`decode_bars` drops, with a ``reason`` and their size."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    reason = (
        F.when(size == 0, "empty")
        .when(is_json_object(F.col("value").cast("string")), "no_symbol")
        .otherwise("not_object")
    )
    dropped = decode(messages).filter(F.col("symbol").isNull())
    return dropped.select(
        *messages.columns, reason.alias("reason"), size.alias("value_bytes")
    )
