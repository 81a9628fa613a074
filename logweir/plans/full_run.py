"""Batch entry point that loads log files through all layers into both aggregate tables."""

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.plans import layer_loads
from logweir.plans.backfill import FULL_RUNS
from logweir.settings import Settings
from logweir.sources.files import read_csv
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake
from logweir.tables import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    MAIN_TABLES,
    PER_DEVICE,
    RAW,
    Table,
)

log = logging.getLogger(__name__)

# Maps each table downstream of the raw table to its source table and load function.
_LOAD_STEPS = {
    CLEANSED.name: (RAW, layer_loads.load_cleansed),
    CURATED.name: (CLEANSED, layer_loads.load_curated),
    PER_DEVICE.name: (CURATED, layer_loads.load_per_device),
    ACROSS_DEVICE.name: (PER_DEVICE, layer_loads.load_across_device),
}


class StepFailedError(RuntimeError):
    """Raised when a step of a full run fails. Subsequent steps are not started."""

    def __init__(self, step: str):
        super().__init__(f"the full run stopped at {step}")
        self.step = step


def run_full_load(
    spark: SparkSession, settings: Settings, resume: bool = True
) -> DataFrame:
    """Rebuild all five tables from the log folder and return their row counts.

    Each layer reads the stored upstream table and is recorded in the journal once it and its copies are written.
    If the previous run was interrupted, its completed layers are skipped and the rest are rebuilt. Pass
    ``resume=False`` to restart from scratch, for example if the logs have changed since that run.
    """
    settings.require("log_folder")
    lake = settings.open_lake(spark)
    journal = Journal(lake, FULL_RUNS)
    interrupted_run_id = journal.unfinished()
    if interrupted_run_id and not resume:
        journal.close(interrupted_run_id)
        interrupted_run_id = None
    journal.apply(
        interrupted_run_id or uuid.uuid4().hex, partial(_load_layers, settings)
    )
    return row_counts(lake)


def load_table(
    lake: Lake, table: Table, settings: Settings, from_csv: bool = False
) -> None:
    """Rebuild one of the five tables from its upstream table, or from that table's CSV folder."""
    if table == RAW:
        layer_loads.load_raw(lake, settings.require("log_folder"))
        return
    source, load_fn = _LOAD_STEPS[table.name]
    load_fn(
        lake,
        (
            read_csv(lake.spark, source, lake.csv_folder(source))
            if from_csv
            else lake.read(source)
        ),
    )


def _load_layers(settings: Settings, run: Change) -> None:
    for table in MAIN_TABLES:
        try:
            run.step(table.name, partial(load_table, run.lake, table, settings))
        except Exception as error:
            log.exception("loading %s failed", table.name)
            raise StepFailedError(table.name) from error
        log.info("%s is complete", table.name)


def row_counts(lake: Lake) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each of the five stored tables."""
    count_dfs = [
        lake.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in MAIN_TABLES
    ]
    return reduce(DataFrame.unionByName, count_dfs)
