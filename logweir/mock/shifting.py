"""Log line shifting. Each step increments the IP address, adds one hour and resamples the HTTP method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.addresses import is_ipv4, parse_octets, increment_address
from logweir.functions.draws import DEFAULT_SEED, seeded_hash, pick
from logweir.functions.lines import QUOTED_TEXT
from logweir.functions.requests import COUNTED_METHODS
from logweir.functions.times import HOUR, format_log_time
from logweir.operators.parsing import with_fields
from logweir.operators.projection import with_computed
from logweir.operators.timeline import with_line_time
from logweir.sources.snapshot import read_table

METHODS = list(COUNTED_METHODS.values())

_FIELD = rf'(?:(?:"{QUOTED_TEXT})?+[^ ]*+ )'
# Matches a usable line up to the end of its method. The groups capture the text that a shift preserves.
_SHIFTED_PARTS = (
    r'\A(?<beforeAddress>"?)[\d.]++'
    # The empty group, and therefore its backreference, matches only if the time field is quoted.
    rf'(?<beforeTime>[^ ]*+ {_FIELD}{_FIELD}(?:"(?<quoted>))?+\D*+)[^ "]*\d'
    rf'(?<beforeMethod>(?:\k<quoted>{QUOTED_TEXT})?+[^ ]*+ {_FIELD}"?+)'
    r'(?:(?<=")(?:\\"|[^ "])*+|[^ ]*+)'
)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``client_ip``, ``second`` and ``usable``: whether the line has an IPv4 client, a timestamp and a request."""
    parsed_df = with_line_time(with_fields(lines_df))
    is_usable = (
        is_ipv4(F.col("client_ip"))
        & F.col("second").isNotNull()
        & F.col("request_line").isNotNull()
    )
    return parsed_df.select(
        *lines_df.columns,
        "client_ip",
        "second",
        is_usable.eqNullSafe(True).alias("usable"),
    )


def select_shiftable_lines(lines_df: DataFrame) -> DataFrame:
    """Return the usable lines with the ``second`` and ``octets`` columns that `shifted_columns` requires."""
    return with_computed(
        classify_lines(lines_df).filter(F.col("usable")),
        octets=parse_octets(F.col("client_ip")),
    )


def shifted_columns() -> dict[str, Column]:
    """Return ``client_ip`` and ``log_time`` after ``shifts`` steps, for rows from `select_shiftable_lines`."""
    steps = F.col("shifts")
    return {
        "client_ip": increment_address(F.col("octets"), steps),
        "log_time": format_log_time(F.col("second") + steps.cast("bigint") * HOUR),
    }


def rewritten_line(client_ip: Column, log_time: Column) -> Column:
    """Substitute the given address and time and the row's ``method`` into a usable ``line``, preserving other text."""
    replacement = F.concat(
        F.lit("${beforeAddress}"),
        client_ip,
        F.lit("${beforeTime}"),
        log_time,
        F.lit("${beforeMethod}"),
        "method",
    )
    return F.regexp_replace("line", _SHIFTED_PARTS, replacement)


def shift_lines(
    lines_df: DataFrame, steps: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one shifted copy of every usable line for each value in `steps`."""
    copies_df = select_shiftable_lines(lines_df.select("line_id", "line")).withColumn(
        "shifts", F.explode(F.lit(list(steps)))
    )
    shifted_df = copies_df.withColumns(
        shifted_columns()
        | {"method": pick(METHODS, seeded_hash(seed, "method", "line_id", "shifts"))}
    )
    line = rewritten_line(F.col("client_ip"), F.col("log_time"))
    return shifted_df.select(
        "line_id", "shifts", "client_ip", "log_time", "method", line.alias("line")
    )


def shift_log_lines(
    spark: SparkSession, snapshot: str, steps: Sequence[int] = (1, 24, 300)
) -> DataFrame:
    """Generate mock traffic by shifting the IP address and timestamp of every usable log line."""
    return shift_lines(read_table(spark, snapshot, "access_lines"), steps)
