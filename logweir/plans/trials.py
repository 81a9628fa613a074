"""End-to-end trial runs of each batch job against a snapshot, in a temporary lake.

Each trial restores the job's exact input rows from the snapshot, in the format the job expects. It then
runs the job and returns the output it wrote.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.hourly import (
    count_across_devices,
    count_per_device,
    with_increasing_ids,
)
from logweir.operators.joins import null_safe_join_conditions
from logweir.operators.ordering import with_global_index
from logweir.operators.timeline import timed_counts, timed_requests
from logweir.plans import deliveries, layer_loads
from logweir.plans.erasure import erase_clients
from logweir.plans.exports import export_per_device, read_export
from logweir.plans.file_loads import load_new_lines
from logweir.plans.full_run import StepFailedError, load_table, run_full_load
from logweir.plans.lookups import check_consumption, first_per_device_rows
from logweir.plans.recount import reaggregate_days
from logweir.plans.retention import archive_expired_days
from logweir.plans.star import load_star, read_star_schema
from logweir.plans.validation import read_invalid_lines, validate_lines
from logweir.quality.census import hourly_census
from logweir.quality.copies import audit_copies
from logweir.session import run_concurrently
from logweir.settings import RetentionSettings, Settings, trial_settings
from logweir.sources.files import read_csv, rows_per_file, write_csv, write_lines
from logweir.sources.filesystem import StoragePath
from logweir.sources.lake import Lake, cluster_by_partition
from logweir.sources.outage import FailingWarehouse
from logweir.sources.scratch import checkpoint, scratch_folder
from logweir.sources.snapshot import read_table, table_location
from logweir.sources.topic import to_payloads
from logweir.tables import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    FILE_LEDGER,
    LAYERS,
    PER_DEVICE,
    RAW,
    RAW_REJECTS,
    Table,
)

DELIVERY_NAME = "snapshot"


def raw_layer_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log files and return the raw table."""
    settings = _restore_log_files(spark, snapshot)
    lake = settings.open_lake(spark)
    layer_loads.load_raw(lake, settings.log_folder)
    return _read_data_columns(lake, RAW)


def cleansed_layer_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the cleansed table from the raw layer's CSV folder and return it."""
    return _read_data_columns(
        _load_from_csv(spark, snapshot, RAW, layer_loads.load_cleansed), CLEANSED
    )


def cleansed_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct raw rows rejected by the cleansed load, with the rejection reason."""
    lake = _create_lake_without_warehouse(spark, snapshot)
    layer_loads.load_cleansed(lake, read_table(spark, snapshot, RAW.name))
    return _read_data_columns(lake, RAW_REJECTS)


def curated_layer_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the curated table from the cleansed layer's CSV folder and return it."""
    return _read_data_columns(
        _load_from_csv(spark, snapshot, CLEANSED, layer_loads.load_curated), CURATED
    )


def log_agg_per_device(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load and return the hourly GET, POST and HEAD counts per client."""
    lake = trial_settings(spark, snapshot).open_lake(spark)
    layer_loads.load_per_device(lake, read_table(spark, snapshot, CLEANSED.name))
    return _read_data_columns(lake, PER_DEVICE)


def log_agg_across_device(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load and return the hourly client counts and totals per HTTP method."""
    lake = trial_settings(spark, snapshot).open_lake(spark)
    requests = timed_requests(read_table(spark, snapshot, CLEANSED.name))
    layer_loads.load_across_device(lake, count_per_device(requests))
    return _read_data_columns(lake, ACROSS_DEVICE)


def lake_full_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log files through all layers and return the row counts of the five tables."""
    return run_full_load(spark, _restore_log_files(spark, snapshot))


def lake_resume_after_stop(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resume a full load after a simulated failure in the cleansed layer and return the across-device table."""
    settings = _restore_log_files(spark, snapshot)
    failing_warehouse = FailingWarehouse(settings.warehouse.folder, CLEANSED)
    try:
        run_full_load(spark, replace(settings, warehouse=failing_warehouse))
    except StepFailedError:
        if not failing_warehouse.has_failed:
            raise
    run_full_load(spark, settings)
    return _read_data_columns(settings.open_lake(spark), ACROSS_DEVICE).drop("row_id")


def first_devices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the first ten rows of the stored per-device table."""
    lake = trial_settings(spark, snapshot).open_lake(spark)
    lake.mount(PER_DEVICE, table_location(snapshot, "device_hour_history"))
    return first_per_device_rows(lake)


def consumption_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the warehouse copy of all cleansed requests for the clients in the first ten per-device rows."""
    lake = trial_settings(spark, snapshot).open_lake(spark)
    lake.mount(PER_DEVICE, table_location(snapshot, "device_hour_history"))
    lake.mount(CLEANSED, table_location(snapshot, CLEANSED.name))
    return check_consumption(lake)


def topic_publish(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the log lines to the topic and return the payloads with their sizes in bytes."""
    payloads = to_payloads(read_table(spark, snapshot, "access_lines"))
    trial_settings(spark, snapshot).topic.publish(payloads)
    return payloads.select(
        "line_id", "payload", F.octet_length("payload").alias("payload_bytes")
    )


def line_validation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate the log lines, quarantine those that cannot be loaded, and return all invalid lines."""
    lake = _create_lake_without_warehouse(spark, snapshot)
    validate_lines(lake, read_table(spark, snapshot, "access_lines"))
    return read_invalid_lines(lake)


def incremental_file_load(
    spark: SparkSession, snapshot: str, runs: int = 3
) -> DataFrame:
    """Load the log files in name order over several incremental runs and return the file ledger."""
    lake = _create_lake_without_warehouse(spark, snapshot)
    load_in_runs(lake, read_table(spark, snapshot, "access_lines"), [CLEANSED], runs)
    return _read_data_columns(lake, FILE_LEDGER)


def load_in_runs(
    lake: Lake, lines: DataFrame, tables: Collection[Table], runs: int
) -> None:
    """Simulate files arriving in name order in evenly sized batches, running an incremental load after each."""
    files = with_global_index(
        lines.select("source_file").distinct(), ["source_file"], "arrival"
    )
    file_count = files.count()
    for run in range(1, runs + 1):
        available_files = files.filter(F.col("arrival") < file_count * run // runs)
        load_new_lines(lake, lines, available_files.select("source_file"), tables)


def curated_merge_new_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge the cleansed delivery into the curated table and return the table with each row's origin."""
    lake = _create_lake_with_curated(spark, snapshot)
    deliveries.merge_into_curated(
        lake, read_table(spark, snapshot, CLEANSED.name), DELIVERY_NAME
    )
    return lake.read(CURATED).select(
        F.when(F.col("delivery").isNull(), "stored")
        .otherwise("delivered")
        .alias("origin"),
        F.coalesce("delivery_row_id", "row_id").alias("origin_row_id"),
        *CURATED.columns,
    )


def per_device_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the cleansed delivery into the per-device table and return the table with each row's outcome."""
    lake = _create_lake_without_warehouse(spark, snapshot)
    history = read_table(spark, snapshot, "device_hour_history")
    run_concurrently(
        spark,
        lambda: lake.overwrite(
            PER_DEVICE,
            cluster_by_partition(lake.placed(PER_DEVICE, history), PER_DEVICE),
        ),
        lambda: lake.overwrite(
            ACROSS_DEVICE, count_across_devices(timed_counts(history))
        ),
    )
    deliveries.upsert_per_device(
        lake, read_table(spark, snapshot, CLEANSED.name), DELIVERY_NAME
    )
    return lake.read(PER_DEVICE).select(
        *PER_DEVICE.columns, deliveries.upsert_outcome(DELIVERY_NAME).alias("outcome")
    )


def curated_reload_days(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload the days covered by the cleansed delivery and return daily curated row counts before and after."""
    lake = _create_lake_with_curated(spark, snapshot)
    before = checkpoint(
        lake.read(CURATED).groupBy("log_date").agg(F.count("*").alias("rows_before"))
    )
    deliveries.reload_curated_days(
        lake, read_table(spark, snapshot, CLEANSED.name), DELIVERY_NAME
    )
    after = (
        lake.read(CURATED)
        .groupBy("log_date")
        .agg(
            F.bool_or(F.col("delivery").isNotNull()).alias("reloaded"),
            F.count("*").alias("rows_after"),
            F.count_distinct("client_ip").alias("clients"),
        )
    )
    daily_counts = after.alias("after").join(
        before.alias("before"),
        null_safe_join_conditions(["log_date"], "after", "before"),
        "left",
    )
    rows_before = F.coalesce("rows_before", F.lit(0)).alias("rows_before")
    return daily_counts.select(
        "after.log_date", "reloaded", rows_before, "rows_after", "clients"
    )


def recount_after_reload(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload the delivered days, reaggregate only that date range, and return the across-device table."""
    lake = _create_lake_with_curated(spark, snapshot)
    delivery = read_table(spark, snapshot, CLEANSED.name)
    lake.overwrite(
        PER_DEVICE,
        with_increasing_ids(count_per_device(timed_requests(lake.read(CURATED)))),
    )
    lake.overwrite(ACROSS_DEVICE, count_across_devices(lake.read(PER_DEVICE)))
    deliveries.reload_curated_days(lake, delivery, DELIVERY_NAME)
    first_day, last_day = (
        timed_requests(delivery).agg(F.min("log_date"), F.max("log_date")).first()
    )
    if first_day:
        reaggregate_days(lake, first_day, last_day)
    return _read_data_columns(lake, ACROSS_DEVICE).drop("row_id")


def warehouse_roundtrip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the curated table to the warehouse and read it back."""
    warehouse = trial_settings(spark, snapshot).warehouse
    warehouse.publish(CURATED, read_table(spark, snapshot, CURATED.name))
    return warehouse.read(spark, CURATED)


def layer_copies_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the curated table and its aggregates, then report whether their CSV and warehouse copies match."""
    settings = trial_settings(spark, snapshot)
    lake = settings.open_lake(spark)
    layer_loads.load_curated(lake, read_table(spark, snapshot, CLEANSED.name))
    for table in (PER_DEVICE, ACROSS_DEVICE):
        load_table(lake, table, settings)
    return audit_copies(lake, (CURATED, PER_DEVICE, ACROSS_DEVICE))


def single_file_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the per-device rows to a single CSV file and read them back with their record numbers."""
    folder = f"{scratch_folder(spark, 'export')}/per_device"
    export_per_device(read_table(spark, snapshot, "device_hour_history"), folder)
    id_column, *other_columns = PER_DEVICE.columns
    return read_export(spark, folder).select(id_column, "record_no", *other_columns)


def client_erasure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Erase all known crawlers from the tables and their copies, and return hourly erased and remaining row counts."""
    lake = trial_settings(spark, snapshot).open_lake(spark)
    history = read_table(spark, snapshot, "device_hour_history")
    run_concurrently(
        spark,
        *(
            partial(lake.publish, table, _read_clustered_by_day(lake, snapshot, table))
            for table in LAYERS
        ),
        partial(
            lake.publish,
            PER_DEVICE,
            cluster_by_partition(lake.placed(PER_DEVICE, history), PER_DEVICE),
        ),
        partial(layer_loads.load_across_device, lake, timed_counts(history)),
    )
    total_rows = F.expr("raw_rows + cleansed_rows + curated_rows + device_rows")
    before = checkpoint(
        hourly_census(lake).select("day_hour", total_rows.alias("rows_before"))
    )
    erase_clients(
        lake, read_table(spark, snapshot, "crawler_labels").filter("is_crawler")
    )
    after = hourly_census(lake)
    hourly_counts = before.alias("before").join(
        after.alias("after"),
        null_safe_join_conditions(["day_hour"], "before", "after"),
        "left",
    )
    count_columns = after.columns[1:]
    hourly_counts = hourly_counts.select(
        "before.day_hour", "rows_before", *count_columns
    ).fillna(0)
    return hourly_counts.select(
        "day_hour",
        (F.col("rows_before") - total_rows).alias("erased_rows"),
        *count_columns,
    )


def expire_old_details(
    spark: SparkSession, snapshot: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Archive the days before the cutoff and return retained and archived row counts per layer and day."""
    settings = trial_settings(spark, snapshot, with_warehouse=False)
    settings = replace(
        settings, retention=RetentionSettings(f"{settings.lake_root}/archive", cutoff)
    )
    lake = settings.open_lake(spark)
    archive = settings.open_archive(spark)
    run_concurrently(
        spark,
        *(
            partial(
                lake.overwrite, table, _read_clustered_by_day(lake, snapshot, table)
            )
            for table in LAYERS
        ),
    )
    archive_expired_days(lake, archive, settings.retention.first_kept_day())
    layer_dfs = (
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "log_date",
            "row_id",
            f"{store is lake} AS kept",
        )
        for table in LAYERS
        for store in (lake, archive)
    )
    by_table_and_day = reduce(DataFrame.union, layer_dfs).groupBy(
        "table_name", "log_date"
    )
    return by_table_and_day.agg(
        F.count_if("kept").alias("kept_rows"),
        F.count_if(~F.col("kept")).alias("archived_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def warehouse_star_load(
    spark: SparkSession, snapshot: str, num_batches: int = 2
) -> DataFrame:
    """Load the curated rows into the warehouse star schema in batches and return the facts joined to the dimensions."""
    lake = trial_settings(spark, snapshot).open_lake(spark)
    curated = read_table(spark, snapshot, CURATED.name)
    for batch_id in range(num_batches):
        load_star(
            lake,
            curated.filter(
                F.pmod(F.xxhash64("row_id"), F.lit(num_batches)) == batch_id
            ),
            str(batch_id),
        )
    return read_star_schema(lake)


def _read_clustered_by_day(lake: Lake, snapshot: str, layer: Table) -> DataFrame:
    return cluster_by_partition(
        lake.placed(layer, read_table(lake.spark, snapshot, layer.name)), layer
    )


def _restore_log_files(spark: SparkSession, snapshot: str) -> Settings:
    """Write the snapshot's lines as text files to a temporary lake's log folder and return the lake's settings."""
    settings = trial_settings(spark, snapshot)
    write_lines(read_table(spark, snapshot, "access_lines"), settings.log_folder)
    return settings


def _load_from_csv(
    spark: SparkSession,
    snapshot: str,
    layer: Table,
    load_fn: Callable[[Lake, DataFrame], None],
) -> Lake:
    lake = trial_settings(spark, snapshot).open_lake(spark)
    df = read_table(spark, snapshot, layer.name)
    use_gzip = (
        StoragePath(spark, table_location(snapshot, layer.name)).size()
        >= lake.gzip_csv_from_bytes
    )
    write_csv(
        df,
        layer,
        lake.csv_folder(layer),
        rows_per_file(spark, df.count()),
        gzip=use_gzip,
    )
    load_fn(lake, read_csv(spark, layer, lake.csv_folder(layer)))
    return lake


def _create_lake_without_warehouse(spark: SparkSession, snapshot: str) -> Lake:
    return trial_settings(spark, snapshot, with_warehouse=False).open_lake(spark)


def _create_lake_with_curated(spark: SparkSession, snapshot: str) -> Lake:
    lake = _create_lake_without_warehouse(spark, snapshot)
    lake.overwrite(CURATED, _read_clustered_by_day(lake, snapshot, CURATED))
    return lake


def _read_data_columns(lake: Lake, table: Table) -> DataFrame:
    return lake.read(table).select(*table.columns)
