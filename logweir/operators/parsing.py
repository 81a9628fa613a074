"""Parse log lines into fields and render fields back into log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import lines as line_format
from logweir.functions.lines import (
    FIELDS,
    to_utc_seconds,
    is_blank,
    extract_log_time,
    strip_brackets,
)
from logweir.operators.projection import with_computed
from logweir.sources.snapshot import read_table

# Fast path: nearly all lines use the standard format, which two splits parse in less than half the time of the regex.
# `pieces` is the line split on quotes. `words` is the text before and after the request line, joined with a quote
# as a placeholder and split on spaces.
_WORDS = """split(concat(get(pieces, 0), '"', get(pieces, 2)), ' ')"""
_HAS_STANDARD_FORMAT = r"""
    size(pieces) = 9 AND get(pieces, 4) = ' ' AND get(pieces, 6) = ' '
    AND size(words) = 9 AND get(words, 5) = '"' AND get(words, 8) = ''
    AND NOT contains(line, r'\"')
"""
_STANDARD_FIELDS = """array(
    get(words, 0), get(words, 1), get(words, 2), get(words, 3), get(words, 4),
    get(pieces, 1), get(words, 6), get(words, 7), get(pieces, 3), get(pieces, 5), get(pieces, 7)
)"""


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into the eleven columns named in `FIELDS`. Malformed lines never raise an error."""
    line, is_standard = F.col("line"), F.col("usual")
    tokenized_df = (
        lines_df.select("*", F.split(line, '"').alias("pieces"))
        .select("*", F.expr(_WORDS).alias("words"))
        .select("*", F.expr(_HAS_STANDARD_FORMAT).alias("usual"))
    )
    parsed_df = with_computed(
        tokenized_df,
        field_values=F.when(is_standard, F.expr(_STANDARD_FIELDS)).otherwise(
            line_format.split_by_pattern(line)
        ),
        # Standard lines have no escaped quotes, and an empty search string makes the replace a no-op.
        escaped_quote=F.when(is_standard, "").otherwise(line_format.ESCAPED_QUOTE),
    )
    field_exprs = [
        f"""nullif(replace(get(field_values, {position}), escaped_quote, '"'), '') AS {name}"""
        for position, name in enumerate(FIELDS)
    ]
    return parsed_df.select(*lines_df.columns, *map(F.expr, field_exprs))


def with_instant(fields_df: DataFrame) -> DataFrame:
    """Add ``instant`` in UTC seconds to parsed lines, dropping those with an invalid time or zone offset."""
    stripped_df = with_computed(
        fields_df,
        bare_time=extract_log_time(F.col("log_time")),
        bare_zone=strip_brackets(F.col("zone_offset")),
    )
    timed_df = with_computed(
        stripped_df, instant=to_utc_seconds(F.col("bare_time"), F.col("bare_zone"))
    )
    return timed_df.filter(F.col("instant").isNotNull()).drop("bare_time", "bare_zone")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with its fields as logged and ``event_ts``, the UTC timestamp of the request."""
    stripped_df = with_computed(
        with_fields(lines_df),
        bare_time=strip_brackets(F.col("log_time")),
        bare_zone=strip_brackets(F.col("zone_offset")),
    )
    time = F.col("bare_time")
    zone = F.col("bare_zone")
    return stripped_df.withColumns(
        {
            "log_time": time,
            "zone_offset": zone,
            "event_ts": F.timestamp_seconds(to_utc_seconds(time, zone)),
        }
    ).drop("line", "bare_time", "bare_zone")


def normalize_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and rewrite each remaining ``line`` with exactly eleven fields and consistent quoting."""
    fields_df = with_fields(lines_df.filter(~is_blank(F.col("line"))))
    return fields_df.withColumn("line", line_format.render_line()).drop(*FIELDS)


def parse_access_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fields and UTC timestamp of every log line, without the raw layer's lossy cleanup."""
    return parse_lines(
        read_table(spark, snapshot, "access_lines").select("line_id", "line")
    )
