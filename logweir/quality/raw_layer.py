"""Profiling of the raw layer and checks on how cleansing will affect it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.requests import (
    COUNTED_METHODS,
    NO_REFERRER,
    NOT_LOGGED,
    strip_characters,
    extract_target,
)
from logweir.functions.text import weighted_mode
from logweir.operators.layers import empty_as_null, request_fingerprint
from logweir.operators.parsing import with_fields
from logweir.operators.projection import with_computed
from logweir.operators.timeline import with_log_time
from logweir.sources.snapshot import read_table
from logweir.tables import RAW_TEXT_COLUMNS

PLACEHOLDERS = (NOT_LOGGED, NO_REFERRER, "")


def reconcile(raw: DataFrame) -> DataFrame:
    """Count duplicate, rejected and cleansed rows per day, and the cleansed rows' contribution to the aggregates.

    Rows without a valid timestamp are grouped under a null date. Grouping by fingerprint avoids shuffling long strings.
    """
    distinct_requests = (
        empty_as_null(raw, RAW_TEXT_COLUMNS)
        .groupBy(
            request_fingerprint().alias("fingerprint"),
            "client_ip",
            "datetime",
            "method",
        )
        .agg(F.count("*").alias("copies"))
    )
    device_hours = (
        with_log_time(distinct_requests)
        .groupBy("log_date", "hour", "client_ip")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_if(F.col("method").isin(*COUNTED_METHODS.values())).alias(
                "counted"
            ),
        )
    )
    has_timestamp = F.col("log_date").isNotNull()
    distinct_rows = F.sum("distinct_rows")
    return device_hours.groupBy("log_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        (F.sum("raw_rows") - distinct_rows).alias("duplicate_rows"),
        F.when(has_timestamp, 0).otherwise(distinct_rows).alias("rejected_rows"),
        F.when(has_timestamp, distinct_rows).otherwise(0).alias("cleansed_rows"),
        F.when(has_timestamp, F.sum("counted")).otherwise(0).alias("counted_requests"),
        F.count("hour").alias("device_rows"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null and placeholder counts, cardinality, maximum length and mode for each text column in one scan."""
    value = F.col("value")
    occurrences = F.col("count")
    value_counts = (
        raw.unpivot([], list(RAW_TEXT_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    profiles = value_counts.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), occurrences)).alias("null_rows"),
        F.sum(F.when(value.isin(*PLACEHOLDERS), occurrences)).alias("placeholder_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        weighted_mode(value, occurrences).alias("top_value"),
        F.max(F.when(value.isNotNull(), occurrences)).alias("top_rows"),
    )
    column_names_df = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(RAW_TEXT_COLUMNS))).alias("column_name")
    )
    return column_names_df.join(profiles, "column_name", "left").fillna(
        0, ["null_rows", "placeholder_rows", "distinct_values", "top_rows"]
    )


def find_duplicates(raw: DataFrame) -> DataFrame:
    """Return the groups of two or more raw rows that cleansing deduplicates to a single row."""
    display_columns = ("client_ip", "datetime", "method", "request")
    return (
        empty_as_null(raw, RAW_TEXT_COLUMNS)
        .groupBy(request_fingerprint().alias("fingerprint"), *display_columns)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_row_id", "last_row_id", "copies", *display_columns)
    )


def find_collisions(lines: DataFrame) -> DataFrame:
    """Return the raw ``request`` values that multiple distinct targets map to after character stripping."""
    target_counts = (
        with_fields(lines)
        .groupBy(extract_target(F.col("request_line")).alias("target"))
        .count()
    )
    return (
        with_computed(target_counts, request=strip_characters(F.col("target")))
        .filter(F.col("request").isNotNull())
        .groupBy("request")
        .agg(
            F.count("*").alias("targets"),
            F.sum("count").alias("lines"),
            weighted_mode(F.col("target"), F.col("count")).alias("main_target"),
        )
        .filter(F.col("targets") > 1)
    )


def layer_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile daily row counts from the raw layer through to the hourly aggregates."""
    return reconcile(read_table(spark, snapshot, "raw_log_details"))


def raw_column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each raw text column before cleansing."""
    return profile_columns(read_table(spark, snapshot, "raw_log_details"))


def duplicate_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the groups of raw rows that cleansing will deduplicate."""
    return find_duplicates(read_table(spark, snapshot, "raw_log_details"))


def cleanup_collisions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report distinct request targets that collide after the raw layer's character stripping."""
    return find_collisions(read_table(spark, snapshot, "access_lines"))
