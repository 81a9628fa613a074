"""Windowed streaming queries: hourly totals published once, and error alerts over 15-minute sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.text import full_match
from logweir.functions.times import DAY
from logweir.operators.messages import (
    ALLOWED_DELAY,
    REQUEST_KEY,
    to_timed_requests,
    aggregate_utc_hours,
    with_line,
)
from logweir.operators.parsing import with_fields
from logweir.plans.repair import HOUR_CHANGES, read_published_hours
from logweir.session import run_concurrently
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake, cluster_by_partition, count_rows_by_partition
from logweir.sources.scratch import cached
from logweir.streaming.runner import idempotent_batch_writer, start_stream
from logweir.tables import (
    COUNTED_MESSAGES,
    ERROR_ALERTS,
    ERROR_WINDOWS,
    MESSAGE_KEY,
    MISSED_REQUESTS,
    UTC_HOURS,
)

ALERT_WINDOW = "15 minutes"
ALERT_SLIDE = "5 minutes"
# An alert requires both a minimum server error count and an error rate of at least 1 / ALERT_ONE_ERROR_IN.
ALERT_MIN_ERRORS = 3
ALERT_ONE_ERROR_IN = 10
# Spark's watermark starts at the Unix epoch and drops earlier events, such as those from a clock that was reset.
# Event times are therefore shifted forward by exactly 2,000 years; query progress reports the shifted times.
_CLOCK_OFFSET_MICROS = 730_485 * DAY * 1_000_000


def _to_stream_clock(timestamp_col: str) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + _CLOCK_OFFSET_MICROS)


def _from_stream_clock(timestamp_col: str) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) - _CLOCK_OFFSET_MICROS)


def publish_closed_hours(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append each UTC hour's totals once, after the watermark passes the end of its window.

    The state store holds one entry per distinct request in the open windows. Unlike ``dropDuplicates``, grouping
    deduplicates before the shuffle, and it emits and evicts an hour's requests in the same batch that closes the
    window. Late and early messages, and those from a partition lagging by more than an hour, are handled by
    `logweir.plans.repair`. Requests that a repair recovers for an open window are included when it closes.
    """
    closed_requests_df = (
        to_timed_requests(messages)
        .filter(F.col("on_time"))
        .withColumn("clock", _to_stream_clock("event_ts"))
        .withWatermark("clock", f"{ALLOWED_DELAY} seconds")
        .groupBy(F.window("clock", "1 hour"), *REQUEST_KEY)
        .count()
        .select(_from_stream_clock("window.start").alias("utc_hour"), *REQUEST_KEY)
    )

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        if not lake.holds(MISSED_REQUESTS):
            with cached(aggregate_utc_hours(batch_df)) as hourly_totals_df:
                lake.append_missing(UTC_HOURS, hourly_totals_df, ["utc_hour"])
            return
        closed_df = change.stage(
            "closed",
            lambda: batch_df.join(read_published_hours(lake), "utc_hour", "anti"),
        )
        if not closed_df.isEmpty():
            missed_df = lake.read(MISSED_REQUESTS).join(
                closed_df.select("utc_hour").distinct(), "utc_hour", "semi"
            )
            change.upsert(
                UTC_HOURS,
                aggregate_utc_hours(closed_df.unionByName(missed_df).distinct()),
                ["utc_hour"],
            )

    write_batch = idempotent_batch_writer(Journal(lake, HOUR_CHANGES), apply_batch)
    return start_stream(closed_requests_df, lake, UTC_HOURS.name, write_batch, interval)


def raise_error_alerts(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert for each sliding window over ``sent_at`` that reaches the server error thresholds.

    An alert is raised as soon as its window qualifies, then updated or retracted as more messages arrive.
    Counts for all windows (288 per day) are stored in the lake instead of in watermarked state, so a message is
    counted regardless of partition lag.
    """
    status = F.col("status_code")
    requests = F.col("requests")
    errors = F.col("errors")
    responses_df = (
        with_fields(with_line(messages))
        .filter(full_match(status, r"\d{3}"))
        .select(*MESSAGE_KEY, "sent_at", status.startswith("5").alias("failed"))
    )

    def merge_window_counts(new_messages_df: DataFrame) -> DataFrame:
        increments_df = new_messages_df.select(
            F.window("sent_at", ALERT_WINDOW, ALERT_SLIDE), "failed"
        ).selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "1L AS requests",
            "bigint(failed) AS errors",
        )
        by_window = increments_df.unionByName(
            lake.read(ERROR_WINDOWS).drop("error_rate")
        ).groupBy("window_start", "window_end")
        totals_df = by_window.agg(
            F.sum(requests).alias("requests"), F.sum(errors).alias("errors")
        )
        return totals_df.withColumn("error_rate", errors / requests)

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        def get_new_messages() -> DataFrame:
            unseen_df = lake.unseen(
                COUNTED_MESSAGES,
                cached_df,
                MESSAGE_KEY,
                count_rows_by_partition(cached_df, COUNTED_MESSAGES),
            )
            return cluster_by_partition(unseen_df, COUNTED_MESSAGES)

        with cached(batch_df) as cached_df:
            new_messages_df = change.stage("messages", get_new_messages)
        windows_df = change.stage(
            "windows", lambda: merge_window_counts(new_messages_df)
        )
        alerts_df = windows_df.filter(
            (errors >= ALERT_MIN_ERRORS) & (errors * ALERT_ONE_ERROR_IN >= requests)
        )
        run_concurrently(
            lake.spark,
            lambda: change.append(COUNTED_MESSAGES, new_messages_df, MESSAGE_KEY),
            lambda: lake.overwrite(ERROR_WINDOWS, windows_df),
            lambda: lake.overwrite(ERROR_ALERTS, alerts_df),
        )

    write_batch = idempotent_batch_writer(Journal(lake, "alerts"), apply_batch)
    slotted_df = lake.in_slots(responses_df, F.unix_seconds("sent_at"))
    return start_stream(slotted_df, lake, ERROR_ALERTS.name, write_batch, interval)
