"""Deterministic row ID assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.ordering import TASK_ROW_BITS, with_global_index
from logweir.operators.timeline import with_layer_time
from logweir.sources.snapshot import read_table

MAX_ROW_ID = 2**63 - 1


def with_compact_ids(stored_df: DataFrame) -> tuple[DataFrame, int]:
    """Compact the sparse ``monotonically_increasing_id`` values of stored rows, without a shuffle.

    IDs are interleaved round-robin across tasks. Returns the DataFrame and an exclusive upper bound on its IDs.
    """
    task_id = F.shiftright("row_id", TASK_ROW_BITS)
    row_offset = F.col("row_id") - F.shiftleft(task_id, TASK_ROW_BITS)
    num_tasks, max_rows = stored_df.agg(
        F.zeroifnull(F.max(task_id) + 1), F.zeroifnull(F.max(row_offset) + 1)
    ).first()
    return (
        stored_df.withColumn("row_id", row_offset * num_tasks + task_id),
        max_rows * num_tasks,
    )


def with_lowest_unused_ids(df: DataFrame, used_ids_df: DataFrame) -> DataFrame:
    """Replace the unique ``row_id`` values of `df` with the lowest IDs not present in `used_ids_df`."""
    gaps_df = (
        df.sparkSession.range(df.count() + used_ids_df.count())
        .toDF("row_id")
        .join(used_ids_df, "row_id", "anti")
    )
    indexed_df = with_global_index(df, ["row_id"], "position").drop("row_id")
    return indexed_df.join(
        with_global_index(gaps_df, ["row_id"], "position"), "position"
    ).select(*df.columns)


def number_by_time(details_df: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``dense_id`` ordered by time, client and ``row_id``, with nulls last."""
    timed_df = with_layer_time(details_df).drop("hour", "log_date")
    sort_keys = [F.asc_nulls_last("second"), F.asc_nulls_last("client_ip"), "row_id"]
    return with_global_index(timed_df, sort_keys, "dense_id").drop("second")


def dense_row_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return all curated requests with dense IDs assigned in time order."""
    curated_df = read_table(spark, snapshot, "curated_log_details").select(
        "row_id", "datetime", "client_ip"
    )
    return number_by_time(curated_df).select(
        "row_id", "dense_id", "datetime", "client_ip"
    )
