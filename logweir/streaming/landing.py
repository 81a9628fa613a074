"""Raw message landing: all messages partitioned by hour, plus late and early ones quarantined for repair.

A redelivered message keeps its original timestamp, so deduplication only reads that hour's or day's partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.messages import hour_folder, sent_date, with_timing
from logweir.sources.lake import Lake
from logweir.sources.scratch import cached
from logweir.streaming.runner import start_stream
from logweir.tables import (
    LANDED_MESSAGES,
    MESSAGE_KEY,
    UNTIMELY_MESSAGES,
    Table,
    conform_to_schema,
)


def land_messages(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each message with a non-null payload exactly once, unparsed and partitioned by its UTC send hour."""
    sent_hour = hour_folder(F.unix_seconds("sent_at"))
    landing_df = messages.filter(F.col("payload").isNotNull()).withColumn(
        "sent_hour", sent_hour
    )
    return _start_exactly_once_sink(landing_df, lake, LANDED_MESSAGES, interval)


def set_aside_untimely(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Quarantine messages that arrived too late or too early for the published hours, in full and exactly once."""
    untimely_df = (
        with_timing(messages)
        .filter(F.col("timing").isNotNull())
        .select("*", sent_date())
    )
    return _start_exactly_once_sink(untimely_df, lake, UNTIMELY_MESSAGES, interval)


def _start_exactly_once_sink(
    messages: DataFrame, lake: Lake, table: Table, interval: str | None
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            lake.append_missing(table, cached_df, MESSAGE_KEY)

    return start_stream(
        conform_to_schema(messages, table), lake, table.name, write_batch, interval
    )
