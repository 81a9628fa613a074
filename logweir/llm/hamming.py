"""Exact Hamming distance search over 64-bit fingerprints.

The bits are split into blocks. Fingerprints within the radius differ in at most `radius` blocks, so they share a
bucket for at least one combination of blocks. Oversized buckets are split recursively on their varying bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.bit_planes import near_pairs, spanning_forest
from logweir.llm.lookups import broadcast_if_small
from logweir.sources.scratch import checkpoint

_BUCKET_KEYS = ["mask", "shared"]
_EDGE_SCHEMA = "left long, right long"


@dataclass(frozen=True)
class HammingSearch:
    """Finds fingerprint pairs within Hamming distance `radius`. The other two fields only affect performance.

    `key_blocks` is the number of blocks per bucket key. Higher values give smaller buckets but replicate each
    fingerprint more times.
    """

    radius: int
    key_blocks: int = 2
    max_bucket: int = 2048

    def __post_init__(self):
        if self.radius < 0 or self.key_blocks < 1 or self.radius + self.key_blocks > 64:
            raise ValueError(
                "radius and key_blocks must cut 64 bits into at least one and at most 64 blocks"
            )
        if self.max_bucket < 2**self.radius:
            raise ValueError(
                "2 ** radius fingerprints can all be near each other, so a bucket must hold that many"
            )

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return a subset of the edges (``left``, ``right``) that preserves the connected components.

        The input must be materialized and distinct on ``fingerprint``. Each task emits a spanning forest, so the
        output scales with the number of fingerprints rather than the number of pairs.
        """
        return self._buckets(fingerprints.select("fingerprint")).mapInArrow(
            partial(_build_spanning_forests, self.radius), _EDGE_SCHEMA
        )

    def links_across(self, labelled: DataFrame) -> DataFrame:
        """Return all edges except those between fingerprints with the same non-null ``label``.

        The input must be materialized and distinct on ``fingerprint``.
        """
        return self._buckets(labelled).mapInArrow(
            partial(_find_cross_edges, self.radius), _EDGE_SCHEMA
        )

    def _buckets(self, df: DataFrame) -> DataFrame:
        """Replicate rows into buckets of at most `max_bucket` rows, partitioned and sorted by bucket key."""

        def assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
            exploded = members.select(*df.columns, F.explode(masks).alias("mask"))
            return exploded.withColumn(
                "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
            )

        bucketed = assign_buckets(
            df, F.array(*(F.lit(mask).cast("long") for mask in self._masks()))
        )
        finalized = []
        while not (oversized := checkpoint(self._crowded(bucketed))).isEmpty():
            oversized = broadcast_if_small(oversized)
            finalized.append(bucketed.join(oversized, _BUCKET_KEYS, "anti"))
            bucketed = checkpoint(
                assign_buckets(
                    bucketed.join(oversized, _BUCKET_KEYS), F.col("finer_masks")
                ).distinct()
            )
        return (
            reduce(DataFrame.unionByName, finalized, bucketed)
            .repartition(*_BUCKET_KEYS)
            .sortWithinPartitions(*_BUCKET_KEYS)
        )

    def _masks(self) -> list[int]:
        num_blocks = self.radius + self.key_blocks
        blocks = [
            2 ** (64 * (block + 1) // num_blocks) - 2 ** (64 * block // num_blocks)
            for block in range(num_blocks)
        ]
        masks = [
            sum(combination) for combination in combinations(blocks, self.key_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _crowded(self, bucketed: DataFrame) -> DataFrame:
        """Return oversized buckets with masks to split them, each adding one of ``radius + 1`` groups of varying bits."""
        finer_masks = F.expr(
            f"""transform(sequence(0, {self.radius}), share -> aggregate(
                    filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                           (bit, place) -> place % {self.radius + 1} = share),
                    ~varying, (finer, bit) -> finer | shiftleft(1L, bit)))"""
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        sizes = bucketed.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        return sizes.filter(F.col("size") > self.max_bucket).select(
            *_BUCKET_KEYS, finer_masks.alias("finer_masks")
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding each batch with its bucket start offsets."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        masks, shared_bits = (combined[name].to_numpy() for name in _BUCKET_KEYS)
        starts = np.flatnonzero(
            np.r_[
                True, (masks[1:] != masks[:-1]) | (shared_bits[1:] != shared_bits[:-1])
            ]
        )
        if len(starts) > 1:
            yield combined.slice(0, starts[-1]), starts[:-1]
        remainder = combined.slice(starts[-1])
    if remainder is not None:
        yield remainder, np.zeros(1, np.int64)


def _find_bucket_pairs(
    batch: pa.RecordBatch, starts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    ends = np.append(starts[1:], len(batch))
    equal_bits = int(np.bitwise_and.reduce(batch["mask"].to_numpy()))
    return near_pairs(
        batch["fingerprint"].to_numpy(),
        np.repeat(ends, ends - starts),
        radius,
        equal_bits,
    )


def _build_spanning_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, starts in _align_batches_to_buckets(batches):
        left, right = _find_bucket_pairs(batch, starts, radius)
        forest_edges = spanning_forest(left, right, len(batch))
        yield pa.record_batch(
            [
                batch["fingerprint"].take(indices[forest_edges])
                for indices in (left, right)
            ],
            ["left", "right"],
        )


def _find_cross_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, starts in _align_batches_to_buckets(batches):
        left, right = (
            batch.take(indices) for indices in _find_bucket_pairs(batch, starts, radius)
        )
        edges = pa.record_batch(
            [left["fingerprint"], right["fingerprint"]], ["left", "right"]
        )
        yield edges.filter(pc.not_equal(left["label"], right["label"]).fill_null(True))
