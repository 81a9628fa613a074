"""Sessionize each client's requests by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import MINUTE, floor_to

# An inactivity gap longer than this starts a new session.
SESSION_GAP = 30 * MINUTE


def activity_spans(
    requests_df: DataFrame, *extra_aggs: Column, pause: int = SESSION_GAP
) -> DataFrame:
    """Aggregate timestamped requests to ``first_second``, ``last_second`` and ``requests`` per client and time slot.

    Each slot is `pause` seconds long, so a client's requests within it belong to one session. Even a high-volume
    client yields only one row per slot, and partial aggregation does most of that reduction before the shuffle.
    """
    return (
        requests_df.groupBy("client_ip", floor_to(F.col("second"), pause).alias("slot"))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("requests"),
            *extra_aggs,
        )
        .drop("slot")
    )


def merge_spans(
    spans_df: DataFrame, *extra_aggs: Column, pause: int = SESSION_GAP
) -> DataFrame:
    """Merge each client's spans that overlap or are at most `pause` seconds apart."""
    client_window = Window.partitionBy("client_ip").orderBy("first_second")
    latest_end = F.max("last_second").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("follows_pause", F.col("first_second") - latest_end > pause)
        .withColumn("session_no", F.count_if("follows_pause").over(client_window))
        .groupBy("client_ip", "session_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("requests").alias("requests"),
            *extra_aggs,
        )
        .drop("session_no")
    )
