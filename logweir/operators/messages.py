"""Transformations for log lines that arrive as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.lines import payload_line
from logweir.functions.requests import method_count_aggs
from logweir.functions.times import HOUR, format_hour_label, to_date
from logweir.operators.layers import raw_columns, request_fingerprint, to_raw
from logweir.operators.parsing import with_fields, with_instant
from logweir.tables import MESSAGE_KEY

# A message is on time if it was sent at most this many seconds after its request, and not before it.
ALLOWED_DELAY = HOUR
# Deduplication key. The first two columns identify a request; the hourly aggregates need the others.
REQUEST_KEY = ("instant", "fingerprint", "client_ip", "method")

_MICROS_PER_SECOND = 1_000_000


def with_line(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("line", payload_line(F.col("payload")))


def sent_date() -> Column:
    """Return the UTC date on which a message was sent."""
    return to_date(F.unix_seconds("sent_at")).alias("sent_date")


def hour_folder(utc_seconds: Column) -> Column:
    """Return the name of the hourly landing folder for the given time."""
    return format_hour_label(utc_seconds, "yyyy-MM-dd-")


def messages_to_raw(messages_df: DataFrame) -> DataFrame:
    """Parse messages into raw rows with message position and ``sent_at``, but no ids. Redeliveries are kept."""
    return to_raw(with_line(messages_df).select(*MESSAGE_KEY, "sent_at", "line"))


def with_timing(messages_df: DataFrame) -> DataFrame:
    """Keep messages with a valid event time and add the parsed fields, ``event_ts``, ``delay_ms`` and ``timing``.

    ``timing`` is ``early``, ``late``, or null if the message is on time.
    """
    event_seconds = F.col("instant")
    delay_micros = F.unix_micros("sent_at") - event_seconds * _MICROS_PER_SECOND
    return with_instant(with_fields(with_line(messages_df))).withColumns(
        {
            "event_ts": F.timestamp_seconds(event_seconds),
            "delay_ms": F.unix_millis("sent_at") - event_seconds * 1000,
            "timing": F.when(delay_micros < 0, "early").when(
                delay_micros > ALLOWED_DELAY * _MICROS_PER_SECOND, "late"
            ),
        }
    )


def to_timed_requests(messages_df: DataFrame) -> DataFrame:
    """Return `REQUEST_KEY`, ``event_ts`` and ``on_time`` for every message with a valid event time."""
    raw_df = with_timing(messages_df).select(
        "instant", "event_ts", "timing", *raw_columns()
    )
    fingerprinted_df = raw_df.withColumn("fingerprint", request_fingerprint())
    return fingerprinted_df.select(
        *REQUEST_KEY, "event_ts", F.col("timing").isNull().alias("on_time")
    )


def aggregate_utc_hours(requests_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute client counts, method counts and any `extra_aggs` per ``utc_hour`` from deduplicated requests."""
    client_count = F.count_distinct("client_ip").alias("no_of_clients")
    return requests_df.groupBy("utc_hour").agg(
        *extra_aggs, client_count, *method_count_aggs()
    )
