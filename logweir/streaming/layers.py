"""Streaming ingestion into the layer, aggregate and session tables.

These queries are stateless. Deduplication state lives in the lake's tables, so late or duplicate messages
are handled correctly regardless of delay, and the results match those of the batch jobs.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.layers import to_curated
from logweir.operators.messages import messages_to_raw
from logweir.operators.timeline import with_layer_time
from logweir.plans.backfill import sync_backfill_state
from logweir.plans.increments import add_requests, needed_columns, with_identity
from logweir.session import run_concurrently
from logweir.settings import Settings
from logweir.sources.files import small_splits, stream_csv
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake, cluster_by_partition, count_rows_by_partition
from logweir.sources.scratch import cached
from logweir.streaming.runner import idempotent_batch_writer, start_stream
from logweir.tables import (
    CLEANSED,
    CURATED,
    MAIN_TABLES,
    MESSAGE_KEY,
    RAW,
    SEEN_MESSAGES,
    Table,
    conform_to_schema,
)


def stream_lake(
    spark: SparkSession,
    settings: Settings,
    tables: Collection[Table] = MAIN_TABLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the configured topic through all layers into both aggregates. This is the streaming entry point."""
    return feed_tables(
        settings.require("topic").read_stream(spark),
        settings.open_lake(spark),
        tables,
        interval,
    )


def feed_tables(
    messages: DataFrame,
    lake: Lake,
    tables: Collection[Table],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the given tables: any of the five main tables and the sessions table.

    Also updates the layers' CSV exports and all five warehouse copies. Choose the tables when the stream
    first starts; a table added later is not backfilled with earlier messages.
    """
    sync_backfill_state(lake)
    downstream_tables = [table for table in tables if table != RAW]
    parsed_df = with_identity(messages_to_raw(messages)).select(
        *MESSAGE_KEY, "sent_at", *needed_columns(tables)
    )

    def store_messages(change: Change, batch_df: DataFrame) -> None:
        def get_new_messages() -> DataFrame:
            slotted_df = lake.in_slots(batch_df, F.unix_seconds("sent_at"))
            return cluster_by_partition(
                lake.unseen(
                    SEEN_MESSAGES,
                    slotted_df,
                    MESSAGE_KEY,
                    count_rows_by_partition(slotted_df, SEEN_MESSAGES),
                ),
                RAW,
            )

        raw_df = change.stage_with_ids("raw", get_new_messages)
        updates = [partial(change.append, SEEN_MESSAGES, raw_df, MESSAGE_KEY)]
        updates.append(partial(change.append_with_copies, RAW, raw_df))
        if downstream_tables:
            updates.append(partial(add_requests, change, raw_df, downstream_tables))
        run_concurrently(lake.spark, *updates)

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        with cached(batch_df) as cached_df, small_splits(lake.spark):
            if RAW in tables:
                store_messages(change, cached_df)
            else:
                add_requests(change, cached_df, downstream_tables)

    return start_stream(
        parsed_df,
        lake,
        "layers",
        idempotent_batch_writer(Journal(lake), apply_batch),
        interval,
    )


def stream_curated_from_files(
    lake: Lake,
    cleansed_folder: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
    line_breaks: bool = True,
) -> StreamingQuery:
    """Stream incoming cleansed CSV files into the curated table and its copies, preserving row ids.

    Pass ``line_breaks=False`` if no value contains a line break, so that large files can be split across tasks.
    """

    def apply_batch(change: Change, batch_df: DataFrame) -> None:
        lake.note_next_row_id(None)
        change.append_with_copies(
            CURATED,
            change.stage("curated", lambda: cluster_by_partition(batch_df, CURATED)),
        )

    cleansed_df = stream_csv(
        lake.spark, CLEANSED, cleansed_folder, files_per_batch, line_breaks
    )
    curated_df = conform_to_schema(with_layer_time(to_curated(cleansed_df)), CURATED)
    return start_stream(
        curated_df,
        lake,
        "curated-files",
        idempotent_batch_writer(Journal(lake), apply_batch),
        interval,
    )
