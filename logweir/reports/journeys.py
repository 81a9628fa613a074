"""Visitor journey reports: sessions, page transitions and the purchase funnel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.requests import is_success, is_static, extract_path
from logweir.functions.times import to_timestamp_ntz
from logweir.operators.joins import with_share
from logweir.operators.ordering import with_lag
from logweir.operators.spans import SESSION_GAP, activity_spans, merge_spans
from logweir.operators.timeline import timed_client_requests
from logweir.sources.snapshot import read_table

# Several visitors can share an IP address; the user agent helps distinguish them.
VISITOR_KEY = ("client_ip", "user_agent")


def cut_sessions(curated: DataFrame, pause: int = SESSION_GAP) -> DataFrame:
    """Return each client's sessions with entry and exit requests. A gap over `pause` seconds ends a session."""
    event = F.struct("second", "row_id", "request")
    spans = activity_spans(
        timed_client_requests(curated),
        F.min(event).alias("entry"),
        F.max(event).alias("exit"),
        pause=pause,
    )
    sessions = merge_spans(
        spans, F.min("entry").alias("entry"), F.max("exit").alias("exit"), pause=pause
    )
    return sessions.select(
        "client_ip",
        to_timestamp_ntz(F.col("first_second")).alias("session_start"),
        to_timestamp_ntz(F.col("last_second")).alias("session_end"),
        "requests",
        F.col("entry.request").alias("entry_request"),
        F.col("exit.request").alias("exit_request"),
    )


def count_moves(curated: DataFrame, pause: int = SESSION_GAP) -> DataFrame:
    """Count direct page-to-page transitions, with each one's share of all transitions from its source page."""
    request = F.col("request")
    is_page_view = (
        is_success(F.col("status_code")) & request.startswith("/") & ~is_static(request)
    )
    page_views = timed_client_requests(curated.filter(is_page_view)).select(
        *VISITOR_KEY, "second", "row_id", extract_path(request).alias("path")
    )
    transitions = (
        with_lag(
            page_views,
            VISITOR_KEY,
            order=["second", "row_id"],
            values=["second", "path"],
        )
        .filter(
            (F.col("previous.path") != F.col("path"))
            & (F.col("second") - F.col("previous.second") <= pause)
        )
        .groupBy(
            F.col("previous.path").alias("from_path"), F.col("path").alias("to_path")
        )
        .agg(F.count("*").alias("moves"))
    )
    return with_share(transitions, ["from_path"], ["to_path"], "moves", "from_share")


def count_funnel(
    curated: DataFrame,
    item_prefix: str = "/item/",
    basket_path: str = "/basket",
    checkout_path: str = "/checkout",
) -> DataFrame:
    """Count the visitors per day who reached each funnel stage in order: item, basket, checkout."""
    path = extract_path(F.col("request"))

    def get_stage_time(is_stage: Column) -> Column:
        return F.when(is_success(F.col("status_code")) & is_stage, F.col("second"))

    # The collected set is bounded: it holds the distinct seconds of one day, so at most 86,400 per visitor.
    visitors = (
        timed_client_requests(curated)
        .groupBy(*VISITOR_KEY, "log_date")
        .agg(
            F.min(get_stage_time(path.startswith(item_prefix))).alias("first_item"),
            F.collect_set(get_stage_time(path == basket_path)).alias("baskets"),
            F.max(get_stage_time(path == checkout_path)).alias("last_checkout"),
        )
        .withColumn(
            "first_basket",
            F.array_min(F.filter("baskets", lambda time: time > F.col("first_item"))),
        )
    )
    return visitors.groupBy("log_date").agg(
        F.count("*").alias("visitors"),
        F.count("first_item").alias("saw_item"),
        F.count("first_basket").alias("then_basket"),
        F.count_if(F.col("last_checkout") > F.col("first_basket")).alias(
            "then_checkout"
        ),
    )


def client_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize each client's requests, splitting on inactivity gaps of more than 30 minutes."""
    return cut_sessions(read_table(spark, snapshot, "curated_log_details"))


def page_transitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count visitors' transitions from each page to the next."""
    return count_moves(read_table(spark, snapshot, "curated_log_details"))


def daily_visit_funnel(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the visitors who progress from an item page to the basket and then to checkout within a day."""
    return count_funnel(read_table(spark, snapshot, "curated_log_details"))
