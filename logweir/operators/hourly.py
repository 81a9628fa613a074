"""The two hourly aggregates: per device and across devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.requests import method_count_aggs, method_sum_aggs
from logweir.functions.text import null_if_empty
from logweir.functions.times import HOUR, format_hour_label, parse_hour_label, to_date


def count_per_device(timed_requests_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute GET, POST and HEAD counts and any `extra_aggs` per hour and client. Missing clients form one group."""
    return (
        timed_requests_df.groupBy(
            "hour", null_if_empty(F.col("client_ip")).alias("client_ip")
        )
        .agg(*method_count_aggs(), *extra_aggs)
        .withColumns(
            {
                "day_hour": format_hour_label(F.col("hour")),
                "log_date": to_date(F.col("hour")),
            }
        )
        .drop("hour")
    )


def with_increasing_ids(per_device_df: DataFrame) -> DataFrame:
    """Sort per-device counts by time and assign ids that increase with the hour.

    The sort is a total order, so a retried task assigns the same ids. It also clusters the rows by day for writing.
    """
    return per_device_df.orderBy("log_date", "day_hour", "client_ip").withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def count_across_devices(per_device_df: DataFrame) -> DataFrame:
    """Compute the client count and method totals for each hour.

    The input has one row per client and hour, so counting rows counts distinct clients. The id is the number of hours
    since the Unix epoch: it increases with time and is stable when an hour is recomputed.
    """
    epoch_hour = (parse_hour_label(F.col("day_hour")) / HOUR).cast("bigint")
    return (
        per_device_df.groupBy("day_hour")
        .agg(F.count("client_ip").alias("no_of_clients"), *method_sum_aggs())
        .select(epoch_hour.alias("row_id"), "*")
    )
