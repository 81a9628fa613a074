"""End-to-end replays of each stream against a snapshot's archived messages, using a scratch lake.

Messages are delivered unchanged, in send order, over several batches. The stream restarts from its
checkpoint for each batch, like a scheduled job. Each replay returns the data the stream wrote.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import HOUR, floor_to
from logweir.operators.messages import with_line
from logweir.plans.file_loads import load_new_files
from logweir.plans.full_run import row_counts, run_full_load
from logweir.plans.trials import load_in_runs
from logweir.quality.census import hourly_census
from logweir.session import session_setting
from logweir.settings import trial_settings
from logweir.sources.files import rows_per_file, write_csv, write_lines
from logweir.sources.lake import Lake
from logweir.sources.outage import FailingWarehouse
from logweir.sources.snapshot import read_table
from logweir.sources.topic import FolderTopic
from logweir.streaming.landing import land_messages, set_aside_untimely
from logweir.streaming.layers import stream_curated_from_files, stream_lake
from logweir.streaming.windows import publish_closed_hours, raise_error_alerts
from logweir.tables import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    ERROR_ALERTS,
    LANDED_MESSAGES,
    MAIN_TABLES,
    MESSAGE_KEY,
    PER_DEVICE,
    RAW,
    RAW_TEXT_COLUMNS,
    SESSIONS,
    UNTIMELY_MESSAGES,
    UTC_HOURS,
    Table,
)

REPLAY_BATCHES = 3


def replay(
    archive_df: DataFrame,
    topic: FolderTopic,
    start_query: Callable[[], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Deliver archived messages to the topic in roughly equal batches, running the stream after each."""
    quantiles = [i / num_batches for i in range(num_batches)]
    total_rows, boundaries = archive_df.agg(
        F.count("*"), F.percentile_approx(F.unix_micros("sent_at"), quantiles, 100)
    ).first()
    messages_per_file = rows_per_file(
        archive_df.sparkSession, total_rows // num_batches
    )
    split_points = [
        F.timestamp_micros(F.lit(boundary))
        for boundary in sorted(set((boundaries or [])[1:]))
    ]
    for start, end in zip([None, *split_points], [*split_points, None]):
        remaining_df = (
            archive_df
            if start is None
            else archive_df.filter(F.col("sent_at") >= start)
        )
        topic.deliver(
            (
                remaining_df
                if end is None
                else remaining_df.filter(F.col("sent_at") < end)
            ),
            messages_per_file,
        )
        start_query().awaitTermination()


def stream_lake_full_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the messages through all layers and return the row counts of the five main tables."""
    return row_counts(
        _replay_into_tables(spark, snapshot, *MAIN_TABLES, with_warehouse=True)
    )


def lake_backfill_then_arrivals(
    spark: SparkSession, snapshot: str, first_arrival: str = "access-2024"
) -> DataFrame:
    """Return hourly row counts and totals after a full load, incremental file loads and streaming into one lake.

    The full load reads the files whose names sort before `first_arrival`; these remain in the log folder. All
    files are gzipped, like rotated logs.
    """
    settings = trial_settings(spark, snapshot)
    lines_df = read_table(spark, snapshot, "access_lines")
    lake = settings.open_lake(spark)
    is_incremental = F.col("source_file") >= first_arrival
    write_lines(lines_df.filter(~is_incremental), settings.log_folder, gzip=True)
    run_full_load(spark, settings)
    for load_index in range(2):
        incremental_df = lines_df.filter(
            is_incremental & (F.pmod(F.hash("source_file"), F.lit(2)) == load_index)
        )
        write_lines(incremental_df, settings.log_folder, mode="append", gzip=True)
        load_new_files(lake, settings.log_folder, MAIN_TABLES)
    replay(
        read_table(spark, snapshot, "topic_messages"),
        settings.topic,
        lambda: stream_lake(spark, settings),
    )
    return hourly_census(lake)


def increment_layer_copies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the warehouse's raw and cleansed layers after incremental file loads followed by streaming."""
    settings = trial_settings(spark, snapshot)
    layers = {"raw": RAW, "cleansed": CLEANSED}
    lake = settings.open_lake(spark)
    tables = list(layers.values())
    load_in_runs(lake, read_table(spark, snapshot, "access_lines"), tables, runs=2)
    replay(
        read_table(spark, snapshot, "topic_messages"),
        settings.topic,
        lambda: stream_lake(spark, settings, tables),
    )
    raw_df, cleansed_df = (
        lake.warehouse.read(spark, table).select(F.lit(name).alias("layer"), "*")
        for name, table in layers.items()
    )
    return raw_df.unionByName(cleansed_df, allowMissingColumns=True)


def stream_raw_layer(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the raw table streamed from the topic, with one row per non-blank message."""
    return (
        _replay_into_tables(spark, snapshot, RAW)
        .read(RAW)
        .select(*MESSAGE_KEY, *RAW_TEXT_COLUMNS)
    )


def stream_cleansed_layer(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the cleansed table streamed from the topic, deduplicated regardless of arrival time."""
    return _read_without_row_id(
        _replay_into_tables(spark, snapshot, CLEANSED), CLEANSED
    )


def stream_curated_restart(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the warehouse's curated table after streaming cleansed files with one failure and a restart.

    The failure is injected after the second batch is written to the lake but before it reaches the warehouse.
    """
    settings = trial_settings(spark, snapshot)
    warehouse = FailingWarehouse(settings.warehouse.folder, CURATED, at_write=2)
    lake = replace(settings, warehouse=warehouse).open_lake(spark)
    folder = lake.csv_folder(CLEANSED)
    files_per_batch = spark.sparkContext.defaultParallelism
    cleansed_df = read_table(spark, snapshot, CLEANSED.name)
    write_csv(
        cleansed_df.repartition(REPLAY_BATCHES * files_per_batch, "row_id"),
        CLEANSED,
        folder,
    )
    try:
        stream_curated_from_files(lake, folder, files_per_batch).awaitTermination()
    except StreamingQueryException:
        if not warehouse.has_failed:
            raise
    stream_curated_from_files(lake, folder, files_per_batch).awaitTermination()
    return warehouse.read(spark, CURATED)


def stream_per_device(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the per-device counts streamed from the topic, including late requests."""
    return _read_without_row_id(
        _replay_into_tables(spark, snapshot, PER_DEVICE), PER_DEVICE
    )


def stream_across_device(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return hourly client counts and method totals after streaming them to the lake and the warehouse."""
    return _read_without_row_id(
        _replay_into_tables(spark, snapshot, ACROSS_DEVICE, with_warehouse=True),
        ACROSS_DEVICE,
    )


def stream_client_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return client sessions streamed from the topic, merged where a late request bridges an inactivity gap."""
    return _read_without_row_id(
        _replay_into_tables(spark, snapshot, SESSIONS), SESSIONS
    )


def stream_topic_landing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the landed messages, read back from their hourly partitions."""
    landed_df = _replay_through_job(spark, snapshot, land_messages).read(
        LANDED_MESSAGES
    )
    sent_hour = F.timestamp_seconds(floor_to(F.unix_seconds("sent_at"), HOUR))
    return with_line(landed_df).select(
        *MESSAGE_KEY, sent_hour.alias("sent_hour"), "line"
    )


def stream_late_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the messages quarantined as late or early, with their delay."""
    untimely_df = _replay_through_job(spark, snapshot, set_aside_untimely).read(
        UNTIMELY_MESSAGES
    )
    return with_line(untimely_df).select(
        *MESSAGE_KEY, "event_ts", "delay_ms", "timing", "line"
    )


def stream_closed_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the published totals for closed hourly UTC windows."""
    return _read_without_row_id(
        _replay_through_job(spark, snapshot, publish_closed_hours), UTC_HOURS
    )


def stream_error_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the alerts for 15-minute sliding windows that reach the server error thresholds."""
    return _read_without_row_id(
        _replay_through_job(spark, snapshot, raise_error_alerts), ERROR_ALERTS
    )


def _replay_into_tables(
    spark: SparkSession, snapshot: str, *tables: Table, with_warehouse: bool = False
) -> Lake:
    settings = trial_settings(spark, snapshot, with_warehouse)
    replay(
        read_table(spark, snapshot, "topic_messages"),
        settings.topic,
        lambda: stream_lake(spark, settings, tables),
    )
    return settings.open_lake(spark)


def _replay_through_job(
    spark: SparkSession, snapshot: str, job: Callable[[DataFrame, Lake], StreamingQuery]
) -> Lake:
    settings = trial_settings(spark, snapshot, with_warehouse=False)
    lake = settings.open_lake(spark)

    def start_query() -> StreamingQuery:
        # Spark never coalesces state partitions, and each writes files in every batch, so use one per core.
        with session_setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(spark.sparkContext.defaultParallelism),
        ):
            return job(settings.topic.read_stream(spark), lake)

    replay(read_table(spark, snapshot, "topic_messages"), settings.topic, start_query)
    return lake


def _read_without_row_id(lake: Lake, table: Table) -> DataFrame:
    return lake.read(table).select(*table.columns).drop("row_id")
