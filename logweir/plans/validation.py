"""Validation of log lines before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.lines import is_blank
from logweir.functions.requests import NOT_LOGGED, extract_method, extract_target
from logweir.functions.sizes import is_byte_count
from logweir.functions.text import full_match
from logweir.operators.layers import BAD_TIME
from logweir.operators.parsing import with_fields
from logweir.operators.timeline import with_line_time
from logweir.sources.lake import Lake
from logweir.tables import ACCEPTED_LINES, QUARANTINED_LINES


def _first_failed_check() -> Column:
    """Return the name of the first check that a parsed line fails. A null field counts as a failure."""
    request_line = F.col("request_line")
    size = F.col("size")
    checks = {
        "blank": ~is_blank(F.col("line")),
        BAD_TIME: F.col("second").isNotNull(),
        "no_client": F.col("client_ip") != NOT_LOGGED,
        "bad_request": extract_method(request_line).isNotNull()
        & extract_target(request_line).isNotNull(),
        "bad_status": full_match(F.col("status_code"), r"[1-5]\d\d"),
        "bad_size": (size == NOT_LOGGED) | is_byte_count(size),
        "incomplete": F.col("forwarded_for").isNotNull(),
    }
    return F.coalesce(
        *(F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items())
    )


def with_validation_result(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for valid lines) and ``rejected`` (true for lines that cannot enter the cleansed layer)."""
    parsed = with_line_time(with_fields(lines))
    return parsed.select(
        *lines.columns,
        _first_failed_check().alias("reason"),
        F.col("second").isNull().alias("rejected")
    )


def validate_lines(lake: Lake, lines: DataFrame) -> None:
    """Split lines into the accepted and quarantine tables. A single write populates both, so row counts reconcile."""
    lake.overwrite_both(
        ACCEPTED_LINES, QUARANTINED_LINES, with_validation_result(lines)
    )


def read_invalid_lines(lake: Lake) -> DataFrame:
    """Return the quarantined lines and the accepted lines that failed a non-fatal check."""
    quarantined = lake.read(QUARANTINED_LINES).withColumn("rejected", F.lit(True))
    accepted_invalid = (
        lake.read(ACCEPTED_LINES)
        .filter(F.col("reason").isNotNull())
        .withColumn("rejected", F.lit(False))
    )
    return quarantined.unionByName(accepted_invalid)
