"""Enforce the retention period by archiving expired date partitions of the three layers."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.plans.backfill import sync_backfill_state
from logweir.session import run_concurrently
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake, cluster_by_partition, count_rows_by_partition
from logweir.tables import LAYERS, Table

log = logging.getLogger(__name__)


def archive_expired_days(lake: Lake, archive: Lake, cutoff: date) -> None:
    """Move each layer's partitions dated before `cutoff` to a separate archive lake, preserving IDs and values.

    A partition is cleared only after all its rows are verified in the archive, so an interrupted run is safe to retry.
    Rows without a valid timestamp never expire. Newer partitions, the aggregates and the layers' copies are unchanged.
    """
    if (
        archive.location_of(LAYERS[0]) == lake.location_of(LAYERS[0])
        or archive.database == lake.database
    ):
        raise ValueError("the archive needs a folder and a database of its own")

    def archive_layers(_: Change) -> None:
        lake.note_next_row_id(lake.next_row_id())
        run_concurrently(
            lake.spark,
            *(
                partial(_archive_table_days, lake, archive, table, cutoff)
                for table in LAYERS
            ),
        )

    # Incremental loads must still recognize expired files and requests, and must not reuse their IDs.
    sync_backfill_state(lake)
    Journal(lake).apply_anew("expire", archive_layers)


def _archive_table_days(lake: Lake, archive: Lake, table: Table, cutoff: date) -> None:
    days = count_rows_by_partition(
        lake.read(table).filter(F.col("log_date") < str(cutoff)), table
    ).keys()
    if not days:
        return

    def find_unarchived_rows() -> DataFrame:
        content_hash = F.xxhash64(*table.columns)
        source_df, archived_df = (
            store.read(table, days).withColumn("content", content_hash)
            for store in (lake, archive)
        )
        return source_df.join(archived_df, ["row_id", "content"], "anti")

    is_new = archive.read(table, days).isEmpty()
    archive.append(
        table,
        (
            lake.read(table, days)
            if is_new
            else cluster_by_partition(find_unarchived_rows(), table)
        ),
    )
    if not find_unarchived_rows().isEmpty():
        raise RuntimeError(f"the archive lacks rows of {table.name}, so its days stay")
    lake.empty_partitions(table, days)
    log.info("moved %d days of %s to the archive", len(days), table.name)
