"""Helpers for TIMESTAMP_NTZ values, treated as UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_SECONDS = 300
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
WEEK_SECONDS = 604_800

_STRICT_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    return F.when(text.rlike(_STRICT_TIME), text.try_cast("timestamp_ntz"))


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, truncating any fraction."""
    return (time - F.expr(_EPOCH)).cast("bigint")


def epoch_millis(time: Column) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return F.floor((time - F.expr(_EPOCH)).cast("decimal(20, 6)") * 1000).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return F.expr(_EPOCH) + seconds.cast("bigint").cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(20, 6)")).cast("bigint")


def round_down(number: Column, step: int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def period_start(time: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``time``."""
    return from_epoch_seconds(round_down(epoch_seconds(time), window_seconds))


def second_of_day(time: Column) -> Column:
    """Return the seconds since midnight."""
    return F.pmod(epoch_seconds(time), F.lit(DAY_SECONDS))


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    return F.right(from_epoch_seconds(seconds).cast("string"), F.lit(8))


def is_bar_aligned(time: Column) -> Column:
    """Return whether ``time`` falls on a five-minute boundary."""
    return epoch_seconds(time) % BAR_SECONDS == 0


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    micros = F.unix_micros(instant).cast("decimal(20, 0)")
    return F.expr(_EPOCH) + (micros / 1_000_000).cast("interval second")


def utc_now() -> Column:
    """Return the start time of the current query in UTC."""
    return from_instant(F.current_timestamp())
