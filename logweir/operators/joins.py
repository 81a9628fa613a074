"""Join helpers for null-safe equality, skewed keys and size-limited broadcasts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.session import shuffle_partitions

# Hashes are 8 bytes each, so the largest broadcast takes a few tens of megabytes on an executor.
MAX_BROADCAST_HASHES = 1_000_000
# At this many keys per 64-bit word, the Bloom filter's false positive rate is about 50%.
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 3


def null_safe_join_conditions(
    join_keys: Sequence[str], left_alias: str, right_alias: str
) -> list[Column]:
    """Build null-safe equality conditions for joining two aliased DataFrames."""
    return [
        F.col(f"{left_alias}.{name}").eqNullSafe(F.col(f"{right_alias}.{name}"))
        for name in join_keys
    ]


def exclude_matching_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other_df`, using a null-safe anti join. Duplicates are preserved."""
    return df.alias("kept").join(
        other_df.select(*key).alias("other"),
        null_safe_join_conditions(key, "kept", "other"),
        "anti",
    )


def prefilter_for_join(
    large_df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_key_rows: int
) -> DataFrame:
    """Before a join on `key`, drop rows of `large_df` that cannot match `keys_df`, so they are never shuffled.

    At most `MAX_BROADCAST_HASHES` entries are broadcast: the key hashes if `num_key_rows` allows, otherwise the words
    of a Bloom filter. If the filter would be saturated, `large_df` is returned unfiltered. Matching rows are never
    dropped, and the subsequent join removes any false positives.
    """
    key_hash = F.xxhash64(*key)
    if num_key_rows <= MAX_BROADCAST_HASHES:
        return large_df.join(
            F.broadcast(keys_df.select(key_hash.alias("key_hash"))),
            key_hash == F.col("key_hash"),
            "semi",
        )
    if num_key_rows <= MAX_BROADCAST_HASHES * _MAX_KEYS_PER_WORD:
        return _apply_bloom_filter(large_df, keys_df, key_hash)
    return large_df


def _apply_bloom_filter(
    large_df: DataFrame, keys_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Filter `large_df` with a blocked Bloom filter. A key's bits share one word, so a single lookup tests them."""
    word_index = F.pmod(key_hash, F.lit(MAX_BROADCAST_HASHES))
    # No masking is needed, because a shift uses only the lowest six bits of its distance.
    bit_positions = (
        F.shiftrightunsigned(key_hash, 64 - 6 * (n + 1)).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("filter_word_no")).agg(
        F.bit_or(key_mask).alias("filter_word")
    )
    might_contain = (word_index == F.col("filter_word_no")) & (
        F.col("filter_word").bitwiseAND(key_mask) == key_mask
    )
    return large_df.join(F.broadcast(bloom_df), might_contain, "semi")


def with_share(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    member_cols: Sequence[str],
    measure_col: str,
    name: str,
) -> DataFrame:
    """Add each member's share of its group's total `measure_col`.

    A window over the group, or a join with its total, would send a skewed group to a single task. Instead, members
    are salted into buckets, the window runs over the bucket subtotals, and the total is joined on the salted key.
    """
    num_buckets = shuffle_partitions(counts_df.sparkSession)
    salted_df = counts_df.withColumn(
        "slice", F.pmod(F.xxhash64(*member_cols), F.lit(num_buckets))
    )
    salted_key = [*group_cols, "slice"]
    totals_df = salted_df.groupBy(*salted_key).agg(
        F.sum(F.sum(measure_col))
        .over(Window.partitionBy(*group_cols))
        .alias("group_total")
    )
    joined_df = salted_df.alias("member").join(
        totals_df.alias("total"),
        null_safe_join_conditions(salted_key, "member", "total"),
    )
    return joined_df.select(
        "member.*", (F.col(measure_col) / F.col("group_total")).alias(name)
    ).drop("slice")
