"""Correct published UTC hourly totals for messages that arrived late, early or from a lagging partition."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import HOUR, floor_to
from logweir.operators.messages import (
    ALLOWED_DELAY,
    REQUEST_KEY,
    hour_folder,
    to_timed_requests,
    aggregate_utc_hours,
)
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake
from logweir.sources.scratch import checkpoint, materialize
from logweir.tables import (
    LANDED_MESSAGES,
    MISSED_REQUESTS,
    UNTIMELY_MESSAGES,
    UTC_HOURS,
)

# Journal shared by the repair job and the stream that publishes the hourly totals.
HOUR_CHANGES = "utc-hours"


def deduplicate_timed_requests(messages_df: DataFrame) -> DataFrame:
    """Return one row per request with ``utc_hour`` and ``on_time`` (true if any of its messages was on time)."""
    requests_df = (
        to_timed_requests(messages_df)
        .groupBy(*REQUEST_KEY)
        .agg(F.bool_or("on_time").alias("on_time"))
    )
    return requests_df.withColumn("utc_hour", _utc_hour(F.col("instant")))


def read_published_hours(lake: Lake) -> DataFrame:
    return lake.read(UTC_HOURS).filter("provisional IS NOT TRUE")


def repair_hours(
    lake: Lake, messages_df: DataFrame, hours_df: DataFrame | None = None
) -> DataFrame:
    """Recompute and upsert the totals of hours that need repair, and return them with ``missed_requests``.

    An hour needs repair if any request was not on time, or if it has closed with incorrect stored totals, as happens
    when a partition lags. Distinct client counts are not additive, so `messages_df` must be complete for every hour,
    or for each ``utc_hour`` in `hours_df` when the repair is limited to those. Hours after the last published one are
    stored as provisional and recomputed when they close. The repair is idempotent.
    """
    requests_df = materialize(deduplicate_timed_requests(messages_df))
    on_time = F.col("on_time")
    hour_start = F.unix_seconds("utc_hour")
    (max_event_time,) = requests_df.filter(on_time).agg(F.max("instant")).first()
    (last_published,) = read_published_hours(lake).agg(F.max(hour_start)).first()
    is_provisional = F.coalesce(hour_start > F.lit(last_published), F.lit(True))
    has_closed = ~is_provisional | (
        hour_start + HOUR + ALLOWED_DELAY <= F.lit(max_event_time)
    )
    totals_df = aggregate_utc_hours(
        requests_df, F.count_if(~on_time).alias("missed_requests")
    )
    totals_df = (
        totals_df if hours_df is None else totals_df.join(hours_df, "utc_hour", "semi")
    )
    stored_df = lake.read(UTC_HOURS).select(
        *UTC_HOURS.columns, F.lit(True).alias("is_stored")
    )
    corrected_df = checkpoint(
        totals_df.join(stored_df, list(UTC_HOURS.columns), "left")
        .filter(
            (F.col("missed_requests") > 0) | (has_closed & F.col("is_stored").isNull())
        )
        .select(*totals_df.columns)
    )

    def write_corrections(change: Change) -> None:
        missed_df = (
            requests_df.filter(~on_time)
            .select(*MISSED_REQUESTS.columns)
            .union(lake.read(MISSED_REQUESTS))
        )
        lake.overwrite(
            MISSED_REQUESTS,
            change.stage("missed", missed_df.filter(is_provisional).distinct),
        )
        change.upsert(
            UTC_HOURS,
            corrected_df.withColumn("provisional", is_provisional),
            ["utc_hour"],
        )

    Journal(lake, HOUR_CHANGES).apply_anew("repair", write_corrections)
    return corrected_df


def repair_since(lake: Lake, start_date: date) -> DataFrame:
    """Run `repair_hours` for only the hours that messages sent on or after `start_date` can affect.

    An hour's messages are either in the untimely messages table or in the landing partition for that hour or the
    next. All other landing partitions are pruned.
    """
    untimely_df = lake.read(UNTIMELY_MESSAGES).withColumn(
        "utc_hour", _utc_hour(F.unix_seconds("event_ts"))
    )
    sent_at = F.unix_seconds("sent_at")
    recent_df = lake.read(LANDED_MESSAGES).filter(F.col("sent_hour") >= str(start_date))
    timely_hours_df = recent_df.select(
        F.explode(F.array(_utc_hour(sent_at - ALLOWED_DELAY), _utc_hour(sent_at)))
    )
    untimely_hours_df = untimely_df.filter(F.col("sent_date") >= start_date).select(
        "utc_hour"
    )
    hours_df = checkpoint(untimely_hours_df.union(timely_hours_df).distinct())
    start = F.unix_seconds("utc_hour")
    sent_hours_df = hours_df.select(
        F.explode(
            F.sequence(start, start + ALLOWED_DELAY + HOUR - 1, F.lit(HOUR))
        ).alias("second")
    )
    partitions = [
        row[0]
        for row in sent_hours_df.select(hour_folder(F.col("second")))
        .distinct()
        .collect()
    ]
    source_dfs = (
        lake.read(LANDED_MESSAGES, partitions),
        untimely_df.join(hours_df, "utc_hour", "semi"),
    )
    landed_df, matched_untimely_df = (
        df.select(*LANDED_MESSAGES.columns) for df in source_dfs
    )
    return repair_hours(lake, landed_df.unionByName(matched_untimely_df), hours_df)


def _utc_hour(epoch_seconds: Column) -> Column:
    return F.timestamp_seconds(floor_to(epoch_seconds, HOUR))
