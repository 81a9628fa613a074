"""Approximate aggregates for dashboards. Only bounded-size sketches are shuffled, regardless of the log size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.requests import section_of
from logweir.functions.sizes import kb_bytes
from logweir.functions.times import format_hour_label
from logweir.operators.projection import with_computed
from logweir.operators.timeline import timed_client_requests, timed_requests
from logweir.reports.clients import DAYS_PER_WEEK
from logweir.settings import scratch_settings
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake
from logweir.sources.snapshot import read_table
from logweir.tables import REACH_SKETCHES

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}
# Tracking this many items keeps the error of a request's count below 0.05% of all rows.
TRACKED_REQUESTS = 6_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _distinct_sketch(column_name: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)), HLL_BITS
    )


def estimate_hours(curated: DataFrame) -> DataFrame:
    """Return the exact request count and approximate distinct client and target counts per hour."""
    hourly_counts = (
        timed_requests(curated)
        .groupBy("hour")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_estimate(_distinct_sketch("client_ip")).alias(
                "approx_clients"
            ),
            F.hll_sketch_estimate(_distinct_sketch("request")).alias("approx_targets"),
        )
    )
    return hourly_counts.select(
        format_hour_label(F.col("hour")).alias("day_hour"), *hourly_counts.columns[1:]
    )


def build_reach_sketches(curated: DataFrame) -> DataFrame:
    """Build one HLL sketch of clients per day and section. Sketches are at most 16 KB and merge losslessly."""
    by_section = timed_client_requests(curated).groupBy(
        "log_date", section_of(F.col("request")).alias("section")
    )
    return by_section.agg(_distinct_sketch("client_ip").alias("clients"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct clients per section from `build_reach_sketches` output."""
    week_window = (
        Window.partitionBy("section")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return sketches.select(
        "log_date",
        "section",
        F.hll_sketch_estimate("clients").alias("day_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(week_window)).alias(
            "week_clients"
        ),
    )


def update_reach(lake: Lake, curated: DataFrame) -> DataFrame:
    """Upsert the sketches for the dates in `curated`, then estimate reach from all stored sketches."""

    def upsert_sketches(change: Change) -> None:
        change.upsert(
            REACH_SKETCHES,
            change.stage("days", lambda: build_reach_sketches(curated)),
            ["log_date"],
        )

    Journal(lake, "reach").apply_anew("update", upsert_sketches)
    return estimate_reach(lake.read(REACH_SKETCHES))


def estimate_sizes(curated: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 response sizes in bytes per section."""
    section_stats = (
        with_computed(curated, bytes=kb_bytes(F.col("size")))
        .filter(F.col("bytes").isNotNull())
        .groupBy(section_of(F.col("request")).alias("section"))
        .agg(
            F.count("*").alias("responses"),
            F.percentile_approx(
                "bytes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("sizes"),
        )
    )
    percentile_cols = [
        F.col("sizes")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return section_stats.select("section", "responses", *percentile_cols)


def estimate_heavy_requests(raw: DataFrame) -> DataFrame:
    """Estimate heavy-hitter counts, returning every request with at least 0.5% of the rows and none below 0.4%."""
    # The midpoint of the two thresholds allows for sketch error in either direction.
    min_share = 0.0045
    max_tracked = F.lit(TRACKED_REQUESTS)
    partial_sketches = (
        raw.filter(F.col("request") != "")
        .select(
            "request", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "request", max_tracked).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail to combine zero sketches.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_share))
    )
    return (
        merged.select("rows", F.inline(top_k))
        .filter(F.col("count") >= min_share * F.col("rows"))
        .select(F.col("item").alias("request"), F.col("count").alias("approx_requests"))
    )


def approx_clients_per_hour(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct clients and request targets per hour."""
    return estimate_hours(read_table(spark, snapshot, "curated_log_details"))


def approx_weekly_reach(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store daily sketches and use them to estimate each section's seven-day reach."""
    return update_reach(
        scratch_settings(spark).open_lake(spark),
        read_table(spark, snapshot, "curated_log_details"),
    )


def approx_size_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate response size percentiles per site section."""
    return estimate_sizes(read_table(spark, snapshot, "curated_log_details"))


def approx_heavy_requests(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the requests that account for a large share of traffic, as candidates for caching."""
    return estimate_heavy_requests(read_table(spark, snapshot, "raw_log_details"))
