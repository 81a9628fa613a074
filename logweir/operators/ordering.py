"""Row numbering, ranking and lag operations that avoid shuffling all rows to a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.draws import DEFAULT_SEED, seeded_hash, one_in
from logweir.functions.literals import literal_array
from logweir.session import shuffle_partitions
from logweir.sources.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in these low bits, the partition id above.
TASK_ROW_BITS = 33

# A group is skewed if it has more rows than this and more than an average shuffle partition.
SKEWED_GROUP_ROWS = 250_000
_EXPECTED_SAMPLES_PER_SKEWED_GROUP = 250
_MIN_BLOCKS_PER_SKEWED_GROUP = 25

# The upper bound lets a task sort its requests in about 100 MB.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 250_000


def slice_offset(df: DataFrame, slice_id: Column) -> Column:
    """Return, for each row, the total number of rows in all preceding slices.

    `slice_id` must be zero-based with bounded cardinality, because one count per slice is collected to the driver.
    """
    row_counts = dict(df.groupBy(slice_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return F.get(literal_array(offsets, "bigint"), slice_id.cast("int"))


def with_global_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row index following a total order.

    The sort is range-partitioned, so it runs in parallel and also splits skewed values of the leading columns. Range
    boundaries vary between evaluations, so the sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, TASK_ROW_BITS)
    index_in_partition = F.col(name) - F.shiftleft(partition_id, TASK_ROW_BITS)
    return sorted_df.withColumn(
        name, slice_offset(sorted_df, partition_id) + index_in_partition
    )


def repartition_evenly(
    df: DataFrame, partition: str, row_counts: Mapping[object, int], key: Sequence[str]
) -> DataFrame:
    """Repartition the rows into as many bounded-size tasks as needed, and add each row's ``task`` number.

    `row_counts` maps each value of `partition` to its row count. The partitions are concatenated and split into equal
    ranges, so each spans few tasks and produces few files. Rows with the same partition and key are co-located, so
    a grouping or window that includes ``task`` needs no further shuffle.
    """
    total_rows = sum(row_counts.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(total_rows // parallelism + 1, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
    )
    values = sorted(row_counts, key=str)
    counts = [row_counts[value] for value in values]
    partition_names = literal_array(map(str, values), "string")
    name = F.coalesce(F.col(partition).cast("string"), F.lit(str(None)))
    size, end_offset = (
        F.map_from_arrays(partition_names, literal_array(map_values, "bigint"))[name]
        for map_values in (counts, accumulate(counts))
    )
    position = end_offset - size + F.pmod(F.xxhash64(*key), size)
    assigned_df = df.withColumn(
        "task", F.coalesce((position / rows_per_task).cast("int"), F.lit(0))
    )
    return assigned_df.repartitionById(max(-(-total_rows // rows_per_task), 1), "task")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in ``place``. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    skew_threshold: int = SKEWED_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``: a struct of `values` from the preceding row in the group, null for a group's first row.

    `order` must be unique within a group. Unskewed groups use a single window. Skewed groups are split into blocks
    that run in parallel; skew detection affects only performance, never the result.
    """
    skewed_hashes = find_skewed_groups(df, group_cols, order, skew_threshold)
    previous = F.lag(F.struct(*values)).over(
        Window.partitionBy(*group_cols).orderBy(*order)
    )
    if not skewed_hashes:
        return df.withColumn("previous", previous)
    is_skewed = F.xxhash64(*group_cols).isin(skewed_hashes)
    unskewed_df = df.filter(~is_skewed).withColumn("previous", previous)
    block_size = max(skew_threshold // _MIN_BLOCKS_PER_SKEWED_GROUP, 1)
    return unskewed_df.unionByName(
        _with_lag_in_blocks(df.filter(is_skewed), group_cols, order, values, block_size)
    )


def find_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    skew_threshold: int,
) -> list[int]:
    """Return hashes of the largest skewed groups, at most one per shuffle partition, estimated from a small sample."""
    rows_per_sample = max(skew_threshold // _EXPECTED_SAMPLES_PER_SKEWED_GROUP, 1)
    skewed_groups_df = (
        df.filter(one_in(rows_per_sample, seeded_hash(DEFAULT_SEED, "probe", *order)))
        .groupBy(F.xxhash64(*group_cols).alias("group_hash"))
        .count()
        .filter(F.col("count") * rows_per_sample > skew_threshold)
        .orderBy(F.desc("count"))
        .limit(shuffle_partitions(df.sparkSession))
    )
    return [row.group_hash for row in skewed_groups_df.collect()]


def _with_lag_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Compute the lag within blocks of consecutive rows. Each block's last row is copied into the next as overlap."""
    position = F.col("position")
    current_block = F.floor(position / block_size)
    next_row_block = F.floor((position + 1) / block_size)
    return (
        with_global_index(df, [*group_cols, *order], "position")
        .withColumn("block", F.explode(F.sequence(current_block, next_row_block)))
        .withColumn(
            "previous",
            F.lag(F.struct(*values)).over(
                Window.partitionBy("block", *group_cols).orderBy(position)
            ),
        )
        .filter(F.col("block") == current_block)
        .drop("block", "position")
    )
