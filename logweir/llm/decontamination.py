"""Benchmark decontamination using spaced seeds, which detect overlaps despite token substitutions.

Texts are compared as tokens, ignoring case, punctuation and line breaks. At each position, a mask selects a subset of
the following tokens, which are hashed into a seed. A seed shared by a document and a benchmark item gives a candidate
alignment, which is then verified token by token.

Null and empty texts never match, on either side. Long texts are not truncated. Document ids may be null or
duplicated, and each row is evaluated on its own text. Items with identical tokens are deduplicated, keeping the
smallest id. An empty corpus gives an empty result, and an empty benchmark leaves every document uncontaminated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.bit_planes import mix64
from logweir.llm.lookups import document_key, join_lookup, anti_join
from logweir.llm.text import Tokenizer, let, sanitize_utf8, split_text_batches
from logweir.sources.scratch import checkpoint, materialize

# Cap the Bloom filter of benchmark seeds at 32 MB. Saturation only lets more false positives into the join.
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 1024
_PROBE_SHIFTS = (0, 32)

_SEED_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES = pa.list_(pa.int64())


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is at least `window` aligned tokens with at most `substitutions` mismatches.

    In a mask, 1 includes a token and 0 skips it. The masks must guarantee a seed hit for every overlap. Items shorter
    than the window must match exactly and in full. Items shorter than every mask are never matched, as they cannot be
    distinguished from ordinary prose.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {start + offset for offset, flag in enumerate(mask) if flag == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all maximal overlaps between documents and benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and the document's token offsets ``start`` (inclusive) and ``end`` (exclusive).
    """
    return _find_overlaps(docs, benchmark, seeds).select(
        "doc.doc_id", "item_id", "start", "end"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` (in tokens) for each input row."""
    per_item = (
        _find_overlaps(docs, benchmark, seeds)
        .groupBy("doc", "item")
        .agg(F.expr("max(end - start) AS tokens"))
    )
    per_doc = per_item.groupBy("doc").agg(
        F.count("*").alias("n_items"), F.max("tokens").alias("longest_overlap")
    )
    joined = join_lookup(
        docs.select(document_key().alias("doc")), per_doc, "doc", "left"
    )
    report = joined.select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *per_doc.columns[1:],
    )
    return report.fillna(0, per_doc.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    return anti_join(
        docs, document_key(), _find_overlaps(docs, benchmark, seeds).select("doc")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find overlaps. The scan emits only excerpts around candidate hits, which are deduplicated before verification."""
    items = _extract_excerpts(benchmark, F.col("item_id"), seeds, None).groupBy(
        "tokens", "seeds", "places"
    )
    items = checkpoint(
        items.agg(F.min("owner").alias("item_id")).withColumn(
            "item", F.xxhash64("tokens")
        )
    )
    item_seeds = _explode_seeds(items, "item").withColumnRenamed("place", "item_place")

    candidates = _extract_excerpts(
        docs, document_key(), seeds, _build_bloom_filter(item_seeds)
    )
    candidates = materialize(
        candidates.withColumn("excerpt", F.xxhash64("tokens", "seeds", "places"))
    )
    excerpts = checkpoint(
        candidates.select("excerpt", "tokens", "seeds", "places").distinct()
    )
    hits = join_lookup(
        _explode_seeds(excerpts, "excerpt"), item_seeds, "seed", spread_by="excerpt"
    )
    alignments = checkpoint(
        hits.select(
            "excerpt", "item", F.expr("int(place - item_place) AS shift")
        ).distinct()
    )

    item_tokens = items.select("item", "item_id", F.col("tokens").alias("item_tokens"))
    alignments = join_lookup(alignments, item_tokens, "item", spread_by="excerpt")
    spans = alignments.join(excerpts.select("excerpt", "tokens"), "excerpt").select(
        "excerpt", "item", "item_id", F.inline(_verify_spans(seeds))
    )
    return join_lookup(
        candidates.select("owner", "excerpt", "offset"),
        spans,
        "excerpt",
        spread_by="owner",
    ).selectExpr(
        "owner AS doc",
        "item",
        "item_id",
        "offset + start AS start",
        "offset + end AS end",
    )


def _explode_seeds(excerpts: DataFrame, key: str) -> DataFrame:
    return excerpts.select(key, F.inline(F.arrays_zip("seeds", "places"))).toDF(
        key, "seed", "place"
    )


def _verify_spans(seeds: SpacedSeeds) -> Column:
    """Align the item with the excerpt at ``shift`` and return the spans that meet the length and mismatch limits."""
    first = F.greatest("shift", F.lit(0))
    item_size = F.size("item_tokens")
    last = F.least(F.size("tokens"), F.col("shift") + item_size) - 1
    mismatches = F.filter(
        F.sequence(first, last),
        lambda i: F.get("tokens", i) != F.get("item_tokens", i - F.col("shift")),
    )
    max_mismatches = F.when(item_size >= seeds.window, seeds.substitutions).otherwise(0)

    def build_spans(boundaries: Column) -> Column:
        def span_after(boundary: Column, index: Column) -> Column:
            end = F.coalesce(F.get(boundaries, index + max_mismatches + 1), last + 1)
            return F.struct((boundary + 1).alias("start"), end.alias("end"))

        candidates = F.transform(
            F.slice(
                boundaries,
                1,
                F.greatest(F.size(boundaries) - max_mismatches - 1, F.lit(1)),
            ),
            span_after,
        )
        return F.filter(
            candidates,
            lambda span: span.end - span.start
            >= F.least(item_size, F.lit(seeds.window)),
        )

    return let(F.concat(F.array(first - 1), mismatches, F.array(last + 1)), build_spans)


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    num_bits = min(
        1 << (item_seeds.count() * _FILTER_BITS_PER_SEED + 64).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = F.explode(
        F.array(
            *(
                F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
    )
    nonzero_words = (
        item_seeds.select(probes.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("index"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS word"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _extract_excerpts(
    texts: DataFrame, source_key: Column, seeds: SpacedSeeds, bloom: Broadcast | None
) -> DataFrame:
    """Extract seeds that pass the optional Bloom filter, the surrounding ``tokens`` and their offsets (``places``)."""
    texts = texts.select(source_key.alias("owner"), sanitize_utf8())
    schema = (
        f"owner {texts.schema['owner'].dataType.simpleString()}, "
        "offset long, tokens array<long>, seeds array<long>, places array<long>"
    )
    return texts.mapInArrow(partial(_extract_excerpt_batches, seeds, bloom), schema)


def _extract_excerpt_batches(
    seeds: SpacedSeeds, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer()
    for batch in split_text_batches(batches):
        tokenized = [text.split() for text in tokenizer.spaced(batch["text"])]
        text_offsets = np.cumsum([0, *map(len, tokenized)])
        tokens = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(tokenized)),
            np.uint64,
            text_offsets[-1],
        )
        hits = np.concatenate(
            [
                _find_seed_hits(tokens, text_offsets, mask, bloom)
                for mask in seeds.masks
            ],
            axis=1,
        )
        if not hits.size:
            continue
        hits = hits[:, np.argsort(hits[1], kind="stable")]
        split_indices = (
            np.flatnonzero(
                (np.diff(hits[0]) > 0) | (np.diff(hits[1]) > 2 * seeds.window)
            )
            + 1
        )
        excerpts = []
        for (row, *_), positions, hashes in np.split(hits, split_indices, axis=1):
            start = max(positions[0] - seeds.window, text_offsets[row])
            end = min(positions[-1] + seeds.window, text_offsets[row + 1])
            excerpts.append(
                (
                    row,
                    start - text_offsets[row],
                    tokens[start:end].view(np.int64),
                    hashes,
                    positions - start,
                )
            )
        rows, offsets, *arrays = zip(*excerpts)
        columns = [
            batch["owner"].take(list(rows)),
            pa.array(offsets),
            *(pa.array(values, _HASHES) for values in arrays),
        ]
        yield pa.record_batch(columns, ["owner", "offset", "tokens", "seeds", "places"])


def _find_seed_hits(
    tokens: np.ndarray, text_offsets: np.ndarray, mask: str, bloom: Broadcast | None
) -> np.ndarray:
    """Return the row index, position and hash of each seed hit in concatenated texts starting at `text_offsets`."""
    count = max(len(tokens) - len(mask) + 1, 0)
    hashes = np.full(count, xxhash.xxh3_64_intdigest(mask.encode()), np.uint64)
    for offset, flag in enumerate(mask):
        if flag == "1":
            hashes *= _SEED_MULTIPLIER
            hashes += tokens[offset : offset + count]
    hashes = mix64(hashes).view(np.int64)
    positions = np.arange(count)
    for shift in _PROBE_SHIFTS if bloom else ():
        bit = (hashes >> shift) & (64 * len(bloom.value) - 1)
        passed = np.flatnonzero((bloom.value[bit >> 6] >> (bit & 63)) & 1)
        hashes = hashes[passed]
        positions = positions[passed]
    rows = np.searchsorted(text_offsets, positions, side="right") - 1
    return np.stack([rows, positions, hashes])[
        :, positions + len(mask) <= text_offsets[rows + 1]
    ]
