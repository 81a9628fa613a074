"""Incremental, exactly-once ingestion of log files, with a ledger of per-file row counts."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.literals import literal_array
from logweir.operators.layers import to_raw
from logweir.plans.backfill import sync_backfill_state
from logweir.plans.increments import add_requests, with_identity
from logweir.session import run_concurrently
from logweir.sources.files import list_files, read_log_files, small_splits
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake
from logweir.tables import CLEANSED, FILE_LEDGER, RAW, Table

log = logging.getLogger(__name__)

# Larger backlogs are split into multiple loads, which bounds the list of file names that each load broadcasts.
FILES_PER_LOAD = 10_000


def load_new_files(
    lake: Lake, log_folder: str, tables: Collection[Table] = (CLEANSED,)
) -> int:
    """Load the files in `log_folder` that are not in the ledger into the raw table and the given downstream tables.

    Files must be immutable once they land in the folder. Previously loaded files are not opened. Returns the number
    of files loaded.
    """
    lines = read_log_files(lake.spark, log_folder)
    return load_new_lines(lake, lines, list_files(lake.spark, log_folder), tables)


def load_new_lines(
    lake: Lake,
    lines: DataFrame,
    files_df: DataFrame,
    tables: Collection[Table] = (CLEANSED,),
    files_per_load: int = FILES_PER_LOAD,
) -> int:
    """Load lines from any source, as in `load_new_files`. `files_df` must have one row per ``source_file``."""
    sync_backfill_state(lake)
    journal, num_loaded = Journal(lake), 0
    while True:
        load_no = _next_load_number(lake, journal)
        processed_df = lake.read(FILE_LEDGER).filter(F.col("load_no") < load_no)
        pending_df = (
            files_df.join(processed_df, "source_file", "anti")
            .orderBy("source_file")
            .limit(files_per_load)
        )
        paths = [row.source_file for row in pending_df.collect()]
        resumed = journal.unfinished() == _change_name(load_no)
        if paths or resumed:
            with small_splits(lake.spark):
                journal.apply(
                    _change_name(load_no), partial(_load, lines, paths, load_no, tables)
                )
            num_loaded += (
                lake.read(FILE_LEDGER).filter(F.col("load_no") == load_no).count()
                if resumed
                else len(paths)
            )
        if len(paths) < files_per_load and not resumed:
            log.info("loaded %d new files", num_loaded)
            return num_loaded


def _change_name(load_no: int) -> str:
    return f"files-{load_no}"


def _next_load_number(lake: Lake, journal: Journal) -> int:
    """Return the number of the next load to run or resume."""
    load_no = lake.read(FILE_LEDGER).agg(F.max("load_no")).first()[0] or 1
    while journal.is_applied(_change_name(load_no)):
        load_no += 1
    return load_no


def _load(
    lines: DataFrame,
    new_paths: Sequence[str],
    load_no: int,
    tables: Collection[Table],
    change: Change,
) -> None:
    """Load one batch of files. A resumed load reuses the file list and staged raw rows from its first attempt."""
    lake = change.lake
    paths = change.step("files", lambda: new_paths)
    lines = lines.select("source_file", "line").filter(F.col("source_file").isin(paths))
    raw_df = change.stage_with_ids("raw", lambda: with_identity(to_raw(lines)))
    indexed_files_df = F.broadcast(
        lake.spark.range(1, numPartitions=1).select(
            F.posexplode(literal_array(paths, "string")).alias("file_no", "source_file")
        )
    )
    _, new_requests_df = run_concurrently(
        lake.spark,
        partial(change.append_with_copies, RAW, raw_df),
        partial(
            add_requests,
            change,
            raw_df.join(indexed_files_df, "source_file"),
            tables,
            lowest=["file_no"],
        ),
    )
    entries_df = _build_ledger_entries(
        lines, raw_df, new_requests_df.join(indexed_files_df, "file_no")
    )
    change.append(
        FILE_LEDGER,
        entries_df.withColumn("load_no", F.lit(load_no).cast("bigint")),
        ["source_file"],
    )


def _build_ledger_entries(
    lines: DataFrame, raw_df: DataFrame, new_requests_df: DataFrame
) -> DataFrame:
    """Build one ledger row per file. A new request is attributed to the first file, by name, that contains it."""
    line_counts_df = lines.groupBy("source_file").agg(F.count("*").alias("lines"))
    raw_counts_df = raw_df.groupBy("source_file").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("second").isNull()).alias("rejected_rows"),
    )
    new_counts_df = new_requests_df.groupBy("source_file").agg(
        F.count("second").alias("new_rows")
    )
    return (
        line_counts_df.join(raw_counts_df, "source_file", "left")
        .join(new_counts_df, "source_file", "left")
        .fillna(0, ["raw_rows", "rejected_rows", "new_rows"])
        .withColumn(
            "duplicate_rows",
            F.col("raw_rows") - F.col("rejected_rows") - F.col("new_rows"),
        )
    )
