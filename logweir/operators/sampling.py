"""Deterministic sampling and random ordering.

`key` lists the columns that uniquely identify a row. The same seed gives the same result regardless of data layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.draws import DEFAULT_SEED, seeded_hash, one_in
from logweir.operators.ordering import slice_offset
from logweir.session import shuffle_partitions
from logweir.sources.snapshot import read_table

_RANDOM_HASH_BITS = 64
_HISTOGRAM_BITS = 10
_MAX_SORTED_CANDIDATES = 100_000
_SLICES_PER_SHUFFLE_PARTITION = 16


def sample_one_in(
    df: DataFrame, n: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability 1/`n`, without a shuffle."""
    return df.filter(one_in(n, seeded_hash(seed, "sample", *key)))


def lowest_n_condition(
    df: DataFrame, count: int, row_hash: Column, key: Sequence[str]
) -> Column:
    """Return a predicate matching exactly the `count` rows with the lowest hashes, or all rows if there are fewer.

    Avoids a global sort. A histogram of the leading hash bits locates the bucket containing the cutoff row,
    subsequent bits narrow that bucket down, and only the remaining candidates are sorted.
    """
    if count <= 0:
        return F.lit(False)
    candidates_df = df
    for remaining_bits in range(
        _RANDOM_HASH_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS
    ):
        bucket = F.shiftright(row_hash, remaining_bits)
        for bucket_id, bucket_size in sorted(
            candidates_df.groupBy(bucket).count().collect()
        ):
            if count <= bucket_size:
                break
            count -= bucket_size
        else:
            return F.lit(True)
        candidates_df = candidates_df.filter(bucket == bucket_id)
        if bucket_size <= _MAX_SORTED_CANDIDATES:
            break
    sort_keys = [row_hash.alias("drawn"), *key]
    cutoff_row = (
        candidates_df.select(*sort_keys)
        .orderBy("drawn", *key)
        .offset(count - 1)
        .first()
    )
    return F.struct(*sort_keys) <= F.struct(
        *(F.lit(value).alias(name) for name, value in cutoff_row.asDict().items())
    )


def sample_exactly(
    df: DataFrame, count: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `count` rows uniformly, without replacement. Supports arbitrarily large samples."""
    return df.filter(
        lowest_n_condition(df, count, seeded_hash(seed, "exact sample", *key), key)
    )


def shuffle_rows(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomize row order for writing by repartitioning and sorting within partitions on a seeded hash."""
    row_hash = seeded_hash(seed, "order", *key)
    return df.repartition(row_hash).sortWithinPartitions(row_hash)


def with_random_position(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``new_position``, a random permutation of 0 to N-1.

    Hashes are uniformly distributed, so their leading bits define balanced range slices without sampling the data.
    """
    slice_bits = (
        shuffle_partitions(df.sparkSession) * _SLICES_PER_SHUFFLE_PARTITION
    ).bit_length()
    row_hash = seeded_hash(seed, "order", *key)
    slice_id = F.shiftright(row_hash, _RANDOM_HASH_BITS - slice_bits) + 2 ** (
        slice_bits - 1
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy(slice_id).orderBy(row_hash, *key)) - 1
    )
    return df.withColumn("new_position", slice_offset(df, slice_id) + index_in_slice)


def shuffle_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every log line with its position in a deterministic random order."""
    lines_df = read_table(spark, snapshot, "access_lines")
    return with_random_position(lines_df, ["line_id"]).select(
        "line_id", "new_position", "line"
    )


def sample_tenth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a deterministic sample of about 10% of the log lines."""
    return sample_one_in(read_table(spark, snapshot, "access_lines"), 10, ["line_id"])


def sample_exact_n(spark: SparkSession, snapshot: str, count: int = 500) -> DataFrame:
    """Sample exactly `count` log lines without replacement."""
    return sample_exactly(
        read_table(spark, snapshot, "access_lines"), count, ["line_id"]
    )
