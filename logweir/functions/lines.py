r"""Parse and format access-log lines: eleven fields, delimited by spaces outside double quotes.

    10.2.0.8 - - [31/Dec/2023:23:59:07 +0530] "GET /find?q=a HTTP/1.1" 200 655 "-" "Navix/5.0 (w64)" "-"

Inside quotes, ``\"`` is an escaped quote and any other backslash is literal. An unclosed quote extends to the end
of the line. Empty and missing fields are null, and extra fields are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.text import null_if_empty, replace_if_present, remove_substrings
from logweir.functions.times import parse_log_time, parse_zone

FIELDS = (
    "client_ip",
    "ident",
    "remote_user",
    "log_time",
    "zone_offset",
    "request_line",
    "status_code",
    "size",
    "referrer",
    "user_agent",
    "forwarded_for",
)
ALWAYS_QUOTED = ("referrer", "forwarded_for")
ESCAPED_QUOTE = '\\"'

# Matches the contents of a quoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
QUOTED_TEXT = r'[^"\\]*+(?:\\"?+[^"\\]*+)*+'
_SPACE_AND_FIELD = rf' "?+((?<="){QUOTED_TEXT}|[^ ]*+)[^ ]*+'


def is_blank(line: Column) -> Column:
    return line.isNull() | (F.ltrim(line) == "")


def split_by_pattern(line: Column) -> Column:
    """Split any line into an array of fields, leaving embedded quotes escaped."""
    return F.regexp_extract_all(F.concat(F.lit(" "), line), F.lit(_SPACE_AND_FIELD), 1)


def strip_brackets(field: Column) -> Column:
    return remove_substrings(field, "[", "]")


def extract_log_time(time_field: Column) -> Column:
    """Extract the log time: the field's text before the first space, with square brackets removed."""
    return null_if_empty(strip_brackets(F.substring_index(time_field, " ", 1)))


def to_utc_seconds(log_time: Column, zone_offset: Column) -> Column:
    """Convert a log time and zone offset to UTC epoch seconds, or null if either is invalid."""
    return parse_log_time(log_time) - parse_zone(zone_offset)


def render_line() -> Column:
    """Serialize the `FIELDS` columns into a log line that parses back to the same fields."""

    def quote(text: Column) -> Column:
        return F.concat(
            F.lit('"'), replace_if_present(text, {'"': ESCAPED_QUOTE}), F.lit('"')
        )

    def render_field(name: str) -> Column:
        text = F.coalesce(F.col(name), F.lit(""))
        if name in ALWAYS_QUOTED:
            return quote(F.trim(text))
        return F.when(text.contains(" ") | text.contains('"'), quote(text)).otherwise(
            text
        )

    return F.concat_ws(" ", *map(render_field, FIELDS))


def payload_line(payload: Column) -> Column:
    """Extract the log line from a message payload, removing at most one trailing newline."""
    # Slice by bytes to avoid the cost of counting characters.
    without_last_byte = (
        payload.cast("binary")
        .substr(F.lit(1), F.octet_length(payload) - 1)
        .cast("string")
    )
    return F.when(payload.endswith("\n"), without_last_byte).otherwise(payload)
