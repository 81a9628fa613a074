"""Parse and format the lake's three timestamp formats.

* log time: ``dd/MMM/yyyy:HH:mm:ss``, in server logs
* layer time: ``MM/dd/yyyy HH:mm:ss``, in the cleansed and curated layers
* hour label: ``MM/dd/yyyy HH``, in the aggregates

All three are wall-clock times. Jobs use integer seconds since 1970-01-01 00:00:00 on the same clock, because
Spark's timestamp functions apply the session time zone and would shift times that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.text import ascii_lower, full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

_LOG_TIME = r"\d\d/\w\w\w/(?!0000)\d\d\d\d:\d\d:\d\d:\d\d"
_LAYER_TIME = r"\d\d/\d\d/(?!0000)\d\d\d\d \d\d:\d\d:\d\d"
_ZONE = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _byte_substring(ascii_text: Column, start: int, length: int) -> Column:
    """Extract a substring by byte position to avoid the cost of counting characters."""
    return ascii_text.cast("binary").substr(start, length).cast("string")


def _to_epoch_seconds(
    year: Column, month: Column, day: Column, time_of_day: Column
) -> Column:
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time_of_day)
    return from_timestamp_ntz(iso.try_cast("timestamp_ntz"))


def _month_digits(log_time: Column) -> Column:
    """Return the two-digit month. Case folding is slow, so it is only used when the exact match fails."""
    month_name = _byte_substring(log_time, 4, 3)
    exact_match = F.nullifzero(F.find_in_set(month_name, F.lit(MONTHS)))
    return _two_digits(
        F.coalesce(
            exact_match, F.find_in_set(ascii_lower(month_name), F.lit(MONTHS.lower()))
        )
    )


def parse_log_time(text: Column) -> Column:
    """Strictly parse a log time to epoch seconds, or null if the format, date or time is invalid."""
    seconds = _to_epoch_seconds(
        _byte_substring(text, 8, 4),
        _month_digits(text),
        _byte_substring(text, 1, 2),
        _byte_substring(text, 13, 8),
    )
    return F.when(full_match(text, _LOG_TIME), seconds)


def parse_layer_time(text: Column) -> Column:
    """Strictly parse a layer time to epoch seconds, or null if the format, date or time is invalid."""
    seconds = _to_epoch_seconds(
        _byte_substring(text, 7, 4),
        _byte_substring(text, 1, 2),
        _byte_substring(text, 4, 2),
        _byte_substring(text, 12, 8),
    )
    return F.when(full_match(text, _LAYER_TIME), seconds)


def parse_hour_label(text: Column) -> Column:
    """Parse an hour label to epoch seconds at the start of the hour, or null if it is invalid."""
    return parse_layer_time(F.concat(text, F.lit(":00:00")))


def parse_zone(text: Column) -> Column:
    """Parse an offset such as ``+0530`` to seconds ahead of UTC, or null if malformed or beyond 18 hours."""
    abs_offset = (
        _byte_substring(text, 2, 2).cast("int") * HOUR
        + _byte_substring(text, 4, 2).cast("int") * MINUTE
    )
    return F.when(
        full_match(text, _ZONE),
        F.when(text.startswith("-"), -1).otherwise(1) * abs_offset,
    )


def floor_to(seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `interval_seconds`."""
    return seconds - F.pmod(seconds, F.lit(interval_seconds))


def to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def day_start(date: Column) -> Column:
    """Return epoch seconds for midnight at the start of the date."""
    return F.unix_date(date).cast("bigint") * DAY


def hour_of_day(seconds: Column) -> Column:
    return F.floor(F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def to_timestamp_ntz(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp without time zone."""
    return _epoch() + seconds.cast("interval second")


def from_timestamp_ntz(timestamp: Column) -> Column:
    return (timestamp - _epoch()).cast("bigint")


def _two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def format_hour_label(seconds: Column, date_pattern: str = "MM/dd/yyyy ") -> Column:
    return F.concat(
        F.date_format(to_date(seconds), date_pattern), _two_digits(hour_of_day(seconds))
    )


def format_log_time(seconds: Column) -> Column:
    time_of_day = to_timestamp_ntz(seconds).cast("string").substr(-8, 8)
    return F.concat(F.date_format(to_date(seconds), "dd/MMM/yyyy:"), time_of_day)


def log_to_layer_time(valid_log_time: Column) -> Column:
    """Convert an already validated log time to the layer time format."""
    text = valid_log_time
    date = F.concat_ws(
        "/",
        _month_digits(text),
        _byte_substring(text, 1, 2),
        _byte_substring(text, 8, 4),
    )
    return F.concat(date, F.lit(" "), _byte_substring(text, 13, 8))
