"""Small-file compaction. Every incremental load adds at least one file to each partition it writes to."""

import logging
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.literals import literal_array
from logweir.sources.files import TARGET_FILE_BYTES, list_files
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake
from logweir.tables import (
    COUNTED_MESSAGES,
    LAYERS,
    NULL_PARTITION,
    SEEN_MESSAGES,
    SEEN_REQUESTS,
    Table,
)

log = logging.getLogger(__name__)

# Partitioned tables written in append mode. Counts and sessions are rewritten, so they need no compaction.
GROWING_TABLES = (*LAYERS, SEEN_REQUESTS, SEEN_MESSAGES, COUNTED_MESSAGES)


def compact(
    lake: Lake, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite each partition that fits in fewer files of the target size, preserving rows, IDs and all other files.

    Compacted files compress better and may allow further compaction, so this repeats until the file count stops
    decreasing. It writes to the lake, so do not run it concurrently with a stream or load.
    """
    if not table.partition:
        raise ValueError(f"{table.name} has no partitions")

    def rewrite_partitions(change: Change) -> None:
        file_counts = dict(
            change.step(
                "files",
                lambda: _find_partitions_to_compact(lake, table, target_file_bytes),
            )
        )
        if file_counts:
            staged_df = change.stage("rows", lambda: lake.read(table, file_counts))
            lake.replace_partitions(
                table,
                _repartition_for_compaction(staged_df, table, file_counts),
                file_counts,
            )
            log.info("compacted %d partitions of %s", len(file_counts), table.name)

    previous_num_files = math.inf
    while (num_files := len(lake.read(table).inputFiles())) < previous_num_files:
        Journal(lake).apply_anew(f"compact-{table.name}", rewrite_partitions)
        previous_num_files = num_files


def get_partition_file_stats(lake: Lake, table: Table) -> DataFrame:
    """Return the ``files`` and ``bytes`` totals per ``partition``, using only the file listing."""
    partition_value = F.regexp_extract(
        "source_file", rf"/{table.partition_column}=([^/]+)/[^/]+$", 1
    )
    files_df = list_files(lake.spark, lake.location_of(table))
    return files_df.groupBy(
        F.nullif(partition_value, F.lit(NULL_PARTITION)).alias("partition")
    ).agg(F.count("*").alias("files"), F.sum("file_bytes").alias("bytes"))


def _find_partitions_to_compact(
    lake: Lake, table: Table, target_file_bytes: int
) -> list[tuple[str | None, int]]:
    min_files = F.ceil(F.col("bytes") / target_file_bytes)
    return (
        get_partition_file_stats(lake, table)
        .filter(min_files < F.col("files"))
        .select("partition", min_files)
        .collect()
    )


def _repartition_for_compaction(
    df: DataFrame, table: Table, file_counts: Mapping[str | None, int]
) -> DataFrame:
    """Repartition so that no table partition exceeds its target file count when written."""
    partition_names = literal_array(
        (name or NULL_PARTITION for name in file_counts), "string"
    )
    partition_name = F.coalesce(
        F.col(table.partition_column).cast("string"), F.lit(NULL_PARTITION)
    )
    num_files = F.map_from_arrays(
        partition_names, literal_array(file_counts.values(), "bigint")
    )[partition_name]
    # Without an explicit partition count, Spark would coalesce small shuffle partitions and write too few files.
    return df.repartition(
        sum(file_counts.values()),
        partition_name,
        F.pmod(F.xxhash64(*table.columns), num_files),
    )
