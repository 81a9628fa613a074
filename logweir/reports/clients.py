"""Traffic reports by client, subnet and cohort.

A single gateway IP can account for a large share of all requests. To limit this skew, every report aggregates before
applying a per-client window, so window partition size is bounded by the time range rather than by request volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.addresses import is_ipv4
from logweir.functions.requests import (
    NOT_LOGGED,
    counted_requests,
    is_failure,
    method_sum_aggs,
)
from logweir.functions.sizes import kb_bytes
from logweir.functions.text import weighted_mode
from logweir.functions.times import DAY, MINUTE, floor_to, to_timestamp_ntz
from logweir.operators.ordering import top_n_per_group
from logweir.operators.parsing import with_fields
from logweir.operators.projection import with_computed
from logweir.operators.timeline import (
    timed_client_requests,
    timed_counts,
    with_line_time,
)
from logweir.sources.snapshot import read_table

DAYS_PER_WEEK = 7


def rank_clients(per_device: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` clients per day by request count, with their share of the day's counted requests."""
    hourly_counts = timed_counts(per_device).withColumn("requests", counted_requests())
    client_totals = hourly_counts.groupBy("log_date", "client_ip").agg(
        F.sum("requests").alias("requests")
    )
    active_clients = client_totals.filter(
        F.col("client_ip").isNotNull() & (F.col("requests") > 0)
    )
    daily_totals = hourly_counts.groupBy("log_date").agg(
        F.sum("requests").alias("day_requests")
    )
    top_clients = top_n_per_group(
        active_clients, ["log_date"], [F.desc("requests"), "client_ip"], places
    ).join(daily_totals, "log_date")
    return top_clients.select(
        "log_date",
        "place",
        "client_ip",
        "requests",
        F.try_divide("requests", "day_requests").alias("day_share"),
    )


def group_by_subnet(per_device: DataFrame) -> DataFrame:
    """Return the client count, active hours, HTTP method totals and top client for each /24 subnet."""
    client_ip = F.col("client_ip")
    ipv4_counts = per_device.filter(is_ipv4(client_ip)).withColumn(
        "network", F.substring_index(client_ip, ".", 3)
    )
    # Grouping sets produce per-IP and per-hour rows in one scan; the key from the other grouping set is null.
    subtotals = ipv4_counts.groupingSets(
        [["network", "client_ip"], ["network", "day_hour"]],
        "network",
        "client_ip",
        "day_hour",
    ).agg(*method_sum_aggs())
    top_host = weighted_mode(
        F.substring_index(client_ip, ".", -1).cast("int"), counted_requests()
    )
    return (
        subtotals.groupBy("network")
        .agg(
            F.count(client_ip).alias("clients"),
            F.count("day_hour").alias("active_hours"),
            *method_sum_aggs(where=client_ip.isNotNull()),
            F.concat_ws(".", "network", top_host.cast("string")).alias("top_client"),
        )
        .withColumn("network", F.concat("network", F.lit(".0/24")))
        .withColumnRenamed("network", "subnet")
    )


def profile_clients(curated: DataFrame) -> DataFrame:
    """Return each client's first and last seen timestamps, traffic totals and user agent statistics."""
    # Grouping sets produce each client's per-hour and per-user-agent rows in one scan. Totals use the hourly rows.
    subtotals = (
        timed_client_requests(curated)
        .withColumn("bytes", kb_bytes(F.col("size")))
        .groupingSets(
            [["client_ip", "hour"], ["client_ip", "user_agent"]],
            "client_ip",
            "hour",
            "user_agent",
        )
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("requests"),
            F.count_if(is_failure(F.col("status_code"))).alias("failed"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        )
    )
    is_hourly_row = F.col("hour").isNotNull()
    return subtotals.groupBy("client_ip").agg(
        to_timestamp_ntz(F.min("first_second")).alias("first_seen"),
        to_timestamp_ntz(F.max("last_second")).alias("last_seen"),
        F.sum(F.when(is_hourly_row, F.col("requests"))).alias("requests"),
        F.count("hour").alias("active_hours"),
        F.sum(F.when(is_hourly_row, F.col("failed"))).alias("failed"),
        F.sum(F.when(is_hourly_row, F.col("bytes"))).alias("total_bytes"),
        F.count("user_agent").alias("agents"),
        weighted_mode(F.col("user_agent"), F.col("requests")).alias("main_agent"),
    )


def find_peak_rates(
    curated: DataFrame, window_seconds: int = MINUTE, rate_limit: int = 30
) -> DataFrame:
    """Return each client's peak request count within `window_seconds` and its requests made while over `rate_limit`.

    Requests are counted per second, then summed over a sliding window partitioned by client and day. Each day's last
    seconds are replicated into the next day's partition so that windows crossing midnight are complete.
    """
    second = F.col("second")
    event_day = floor_to(second, DAY)
    overlap_day = floor_to(second + window_seconds - 1, DAY)
    sliding_window = (
        Window.partitionBy("client_ip", "day")
        .orderBy(second)
        .rangeBetween(1 - window_seconds, 0)
    )
    rolling_counts = (
        timed_client_requests(curated)
        .groupBy("client_ip", second)
        .agg(F.count("*").alias("requests"))
        .withColumn("day", F.explode(F.sequence(event_day, overlap_day, F.lit(DAY))))
        .withColumn("load", F.sum("requests").over(sliding_window))
        .filter(F.col("day") == event_day)
    )
    request_rate = F.col("load")
    return rolling_counts.groupBy("client_ip").agg(
        F.sum("requests").alias("requests"),
        F.max(request_rate).alias("peak_requests"),
        to_timestamp_ntz(F.min(F.struct(-request_rate, second))["second"]).alias(
            "peak_at"
        ),
        F.sum(F.when(request_rate > rate_limit, F.col("requests")).otherwise(0)).alias(
            "over_limit"
        ),
    )


def count_active_clients(curated: DataFrame) -> DataFrame:
    """Return exact daily, new and rolling seven-day active client counts for every day with traffic.

    A client stays active for a week after a visit or until its next visit, whichever comes first. A client's intervals
    never overlap, so their counts are additive and no rolling distinct count is needed.
    """
    log_date = F.col("log_date")
    client_window = Window.partitionBy("client_ip").orderBy(log_date)
    active_intervals = (
        timed_client_requests(curated)
        .select("client_ip", log_date)
        .distinct()
        .select(
            log_date.alias("visit_date"),
            F.lag(log_date).over(client_window).isNull().alias("is_new"),
            F.least(
                F.datediff(F.lead(log_date).over(client_window), log_date),
                F.lit(DAYS_PER_WEEK),
            ).alias("days"),
        )
        .groupBy("visit_date", "is_new", "days")
        .agg(F.count("*").alias("clients"))
    )
    client_count = F.col("clients")
    is_visit_day = F.col("days_later") == 0
    return (
        active_intervals.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("visit_date", "days_later").alias("log_date"))
        .agg(
            F.sum(F.when(is_visit_day, client_count)).alias("day_clients"),
            F.sum(
                F.when(is_visit_day & F.col("is_new"), client_count).otherwise(0)
            ).alias("new_clients"),
            F.sum(client_count).alias("week_clients"),
        )
        .filter(F.col("day_clients").isNotNull())
    )


def follow_cohorts(per_device: DataFrame) -> DataFrame:
    """Compute daily retention for client cohorts defined by first-seen date."""
    visits = (
        timed_counts(per_device)
        .filter(F.col("client_ip").isNotNull())
        .select("client_ip", "log_date")
        .distinct()
    )
    return (
        visits.withColumn(
            "first_date", F.min("log_date").over(Window.partitionBy("client_ip"))
        )
        .groupBy("first_date", F.datediff("log_date", "first_date").alias("days_later"))
        .agg(F.count("*").alias("clients"))
        # The whole cohort is active on its first day, so the maximum daily count equals the cohort size.
        .withColumn(
            "cohort_size", F.max("clients").over(Window.partitionBy("first_date"))
        )
        .withColumn("retention", F.col("clients") / F.col("cohort_size"))
    )


def summarize_proxy_traffic(lines: DataFrame) -> DataFrame:
    """Count forwarded requests and distinct originating devices per day and gateway.

    The layer tables drop the X-Forwarded-For field, so their aggregates count a gateway as one device. Here a device
    is identified by the first address in that field. Duplicate lines are counted once.
    """
    device_ip = F.trim(F.substring_index("forwarded_for", ",", 1))
    forwarded = with_computed(
        with_fields(lines.select("line")), device=device_ip
    ).filter(F.col("client_ip").isNotNull() & ~F.col("device").isin("", NOT_LOGGED))
    device_counts = (
        with_line_time(forwarded)
        .filter(F.col("second").isNotNull())
        .select("line", "log_date", F.col("client_ip").alias("gateway"), "device")
        .distinct()
        .groupBy("log_date", "gateway", "device")
        .count()
    )
    return device_counts.groupBy("log_date", "gateway").agg(
        F.sum("count").alias("requests"),
        F.count("*").alias("devices"),
        weighted_mode(F.col("device"), F.col("count")).alias("top_device"),
        F.max("count").alias("top_requests"),
    )


def gateway_devices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the devices behind each gateway, which the per-device aggregates treat as a single client."""
    return summarize_proxy_traffic(read_table(spark, snapshot, "access_lines"))


def top_clients_per_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top ten clients per day and their share of daily traffic."""
    return rank_clients(read_table(spark, snapshot, "device_hour_history"))


def subnet_traffic(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate traffic per /24 subnet to detect activity distributed across neighbouring IP addresses."""
    return group_by_subnet(read_table(spark, snapshot, "device_hour_history"))


def client_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return an activity summary for each client."""
    return profile_clients(read_table(spark, snapshot, "curated_log_details"))


def client_peak_rate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each client's peak 60-second request rate, for setting rate limits and detecting scrapers."""
    return find_peak_rates(read_table(spark, snapshot, "curated_log_details"))


def rolling_active_clients(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count daily, new and rolling seven-day active clients."""
    return count_active_clients(read_table(spark, snapshot, "curated_log_details"))


def client_retention(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report daily client retention by first-seen cohort."""
    return follow_cohorts(read_table(spark, snapshot, "device_hour_history"))
