"""Traffic volume reports by time period, site section and device class."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.requests import (
    device_class,
    method_count_aggs,
    extract_method,
    method_sum_aggs,
    extract_path,
    section_of,
)
from logweir.functions.sizes import kb_bytes
from logweir.functions.text import fingerprint
from logweir.functions.times import (
    HOUR,
    day_start,
    floor_to,
    format_hour_label,
    hour_of_day,
    to_date,
)
from logweir.operators.messages import aggregate_utc_hours
from logweir.operators.ordering import top_n_per_group
from logweir.operators.parsing import with_fields, with_instant
from logweir.operators.projection import with_computed
from logweir.operators.timeline import timed_counts, timed_requests
from logweir.sources.snapshot import read_table

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
ANOMALY_FACTOR = 3


def roll_up(device_counts: DataFrame) -> DataFrame:
    """Aggregate method totals and exact distinct client counts per hour, day and month, plus a grand total."""
    counts = timed_counts(device_counts)
    label = F.col("day_hour")
    periods = F.create_map(
        *(F.lit("hour"), label),
        *(F.lit("day"), label.substr(1, 10)),
        *(F.lit("month"), F.concat(label.substr(1, 3), label.substr(7, 4))),
    )
    measures = [
        F.count_distinct("client_ip").alias("no_of_clients"),
        *method_sum_aggs(),
    ]
    by_period = counts.select("*", F.explode(periods).alias("grain", "period_label"))
    total = counts.agg(
        F.lit("total").alias("grain"), F.lit("all").alias("period_label"), *measures
    )
    return by_period.groupBy("grain", "period_label").agg(*measures).unionByName(total)


def count_utc_hours(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and count requests, clients and methods per UTC hour, regardless of server time zone."""
    requests = with_instant(with_fields(lines.select("line"))).select(
        fingerprint(F.col("line")).alias("fingerprint"),
        F.timestamp_seconds(floor_to(F.col("instant"), HOUR)).alias("utc_hour"),
        "client_ip",
        extract_method(F.col("request_line")).alias("method"),
    )
    return aggregate_utc_hours(requests.distinct(), F.count("*").alias("requests"))


def rank_paths(curated: DataFrame, places: int = 20) -> DataFrame:
    """Return each day's top `places` paths by request count, with their distinct client counts."""
    path_counts = (
        timed_requests(curated)
        .withColumn("path", extract_path(F.col("request")))
        .filter(F.col("path") != "")
        .groupBy("log_date", "path")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_ip").alias("clients"),
        )
    )
    top_paths = top_n_per_group(
        path_counts, ["log_date"], [F.desc("requests"), "path"], places
    )
    return top_paths.select("log_date", "place", "path", "requests", "clients")


def sum_bandwidth(curated: DataFrame) -> DataFrame:
    """Sum the bytes served per day and site section, with a running total per section."""
    cumulative_window = Window.partitionBy("section").orderBy("log_date")
    return (
        timed_requests(curated)
        .select(
            "log_date",
            section_of(F.col("request")).alias("section"),
            kb_bytes(F.col("size")).alias("bytes"),
        )
        .groupBy("log_date", "section")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("bytes").isNull()).alias("unsized"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
        )
        .withColumn("running_bytes", F.sum("total_bytes").over(cumulative_window))
    )


def split_by_device_class(curated: DataFrame) -> DataFrame:
    """Count daily requests, clients and methods per device class: phones, tablets, crawlers and other agents."""
    return (
        with_computed(timed_requests(curated), agent=F.lower("user_agent"))
        .groupBy("log_date", device_class(F.col("agent")).alias("device_class"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_ip").alias("no_of_clients"),
            *method_count_aggs(),
        )
    )


def hourly_requests(curated: DataFrame) -> DataFrame:
    """Return ``log_date``, ``hour_of_day`` and ``requests`` for days with traffic, zero-filling missing hours."""
    hour = F.col("hour")
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct(hour_of_day(hour), "count"))
    ).alias("counted")
    days = (
        timed_requests(curated)
        .groupBy(hour)
        .count()
        .groupBy(to_date(hour).alias("log_date"))
        .agg(counts_by_hour)
    )
    return days.select("*", every_hour_of_day()).select(
        "log_date",
        "hour_of_day",
        F.coalesce(F.try_element_at("counted", "hour_of_day"), F.lit(0)).alias(
            "requests"
        ),
    )


def every_hour_of_day() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")


def day_hour_label() -> Column:
    """Build the ``day_hour`` label from ``log_date`` and ``hour_of_day``."""
    return format_hour_label(
        day_start(F.col("log_date")) + F.col("hour_of_day") * HOUR
    ).alias("day_hour")


def flag_unusual_hours(curated: DataFrame) -> DataFrame:
    """Classify every hour of the days with traffic against the median of the same hour over the preceding week."""
    baseline_window = (
        Window.partitionBy("hour_of_day")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    requests = F.col("requests")
    baseline = F.col("baseline")
    median = F.when(
        F.count("*").over(baseline_window) >= MIN_BASELINE_DAYS,
        F.percentile(requests, 0.5).over(baseline_window),
    )
    classification = (
        F.when(requests > ANOMALY_FACTOR * baseline, "spike")
        .when(ANOMALY_FACTOR * requests < baseline, "drop")
        .when(baseline.isNotNull(), "normal")
    )
    counts_with_baseline = hourly_requests(curated).withColumn("baseline", median)
    return counts_with_baseline.select(
        day_hour_label(), requests, baseline, classification.alias("verdict")
    )


def traffic_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up the stored per-device counts to hours, days, months and a grand total."""
    return roll_up(read_table(spark, snapshot, "device_hour_history"))


def utc_hourly_traffic(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate traffic per UTC hour across servers that log in different time zones."""
    return count_utc_hours(read_table(spark, snapshot, "access_lines"))


def top_paths_per_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the 20 most requested paths per day."""
    return rank_paths(read_table(spark, snapshot, "curated_log_details"))


def section_bandwidth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sum the bytes served per day and site section."""
    return sum_bandwidth(read_table(spark, snapshot, "curated_log_details"))


def device_class_traffic(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate daily traffic by device class."""
    return split_by_device_class(read_table(spark, snapshot, "curated_log_details"))


def hourly_traffic_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag hourly traffic spikes and drops relative to the preceding week, including hours with no requests."""
    return flag_unusual_hours(read_table(spark, snapshot, "curated_log_details"))
