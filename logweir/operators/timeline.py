"""Derive time columns for stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.lines import extract_log_time
from logweir.functions.times import (
    HOUR,
    floor_to,
    parse_hour_label,
    parse_layer_time,
    parse_log_time,
    to_date,
)
from logweir.operators.projection import with_computed


def with_time(df: DataFrame, seconds: Column) -> DataFrame:
    """Add ``second``, ``hour`` (start of the hour in seconds) and ``log_date``, all null when `seconds` is null.

    An existing ``second`` column, such as the curated table's, is used instead of `seconds`.
    """
    second = F.col("second")
    timed_df = df if "second" in df.columns else with_computed(df, second=seconds)
    return timed_df.withColumns(
        {"hour": floor_to(second, HOUR), "log_date": to_date(second)}
    )


def with_log_time(raw_df: DataFrame) -> DataFrame:
    """Apply `with_time` to raw rows."""
    return with_time(raw_df, parse_log_time(F.col("datetime")))


def with_line_time(fields_df: DataFrame) -> DataFrame:
    """Apply `with_time` to parsed log lines."""
    return with_log_time(
        fields_df.withColumn("datetime", extract_log_time(F.col("log_time")))
    )


def with_layer_time(details_df: DataFrame) -> DataFrame:
    """Apply `with_time` to cleansed or curated rows."""
    return with_time(details_df, parse_layer_time(F.col("datetime")))


def with_label_time(counts_df: DataFrame) -> DataFrame:
    """Apply `with_time` to hourly counts."""
    return with_time(counts_df, parse_hour_label(F.col("day_hour")))


def timed_requests(details_df: DataFrame) -> DataFrame:
    """Return the cleansed or curated rows that have a valid timestamp."""
    return with_layer_time(details_df).filter(F.col("second").isNotNull())


def timed_client_requests(details_df: DataFrame) -> DataFrame:
    """Return the cleansed or curated rows that have a valid timestamp and a non-null client IP."""
    return timed_requests(details_df.filter(F.col("client_ip").isNotNull()))


def timed_counts(counts_df: DataFrame) -> DataFrame:
    """Return the hourly counts that have a valid ``day_hour`` label."""
    return with_label_time(counts_df).filter(F.col("second").isNotNull())
