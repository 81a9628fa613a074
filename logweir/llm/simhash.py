"""Near-duplicate detection using SimHash (Charikar, 2002) with bit-sliced comparison.

Each text is lowercased (ASCII only) and split into word shingles, including repeats; a text shorter than the shingle
size forms one shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Documents
whose fingerprints are within the Hamming radius are linked and grouped into connected components.

Null, empty and blank texts have fingerprint zero and are linked like any other. Long texts are never truncated. A null
id never represents a group that has a non-null id. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.bit_planes import majority_bits
from logweir.llm.components import connected_components
from logweir.llm.hamming import HammingSearch
from logweir.llm.lookups import (
    column,
    document_key,
    join_lookup,
    with_lookup_entry,
    anti_join,
)
from logweir.llm.text import split_text_batches
from logweir.sources.scratch import checkpoint, materialize

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
DEFAULT_SEARCH = HammingSearch(radius=2)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: HammingSearch = DEFAULT_SEARCH,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id`` (the group's smallest id) for each input row."""
    grouped = _with_group_representative(docs, shingle_words, search)
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: HammingSearch = DEFAULT_SEARCH,
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. If it is duplicated, keep one copy."""
    grouped = _with_group_representative(docs, shingle_words, search)
    key_counts = grouped.groupBy(
        "doc", (F.col("doc") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = anti_join(docs, document_key(), duplicate_keys.select("doc"))
    duplicated_representatives = duplicate_keys.filter("stays")
    if duplicated_representatives.isEmpty():
        return unique_docs
    joined, entry = with_lookup_entry(docs, document_key(), duplicated_representatives)
    row_struct = F.struct(*map(column, docs.columns))
    deduplicated = (
        joined.filter(entry.isNotNull())
        .groupBy(document_key())
        .agg(F.min_by(row_struct, F.to_json(row_struct)).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, search: HammingSearch
) -> DataFrame:
    """Return each row's document key (``doc``), its ``fingerprint`` and the smallest key in its group (``first``).

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(document_key().alias("doc"), F.col("text").cast("binary"))
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, fingerprint long"
    doc_fingerprints = materialize(
        texts.mapInArrow(partial(_compute_fingerprints, shingle_words), schema)
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = connected_components(
        search.spanning_links(distinct_fingerprints)
    ).toDF("fingerprint", "component")
    grouped = join_lookup(distinct_fingerprints, components, "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = grouped.groupBy("component").agg(F.min("first").alias("first"))
    labels = join_lookup(
        grouped.drop("first"), representatives, "component", spread_by="fingerprint"
    ).drop("component")
    return join_lookup(doc_fingerprints, labels, "fingerprint", spread_by="doc")


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes = [
            _shingle_hashes(text or b"", shingle_words)
            for text in batch["text"].to_pylist()
        ]
        fingerprints = majority_bits(
            np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64)
        )
        yield pa.record_batch([batch["doc"], fingerprints], ["doc", "fingerprint"])


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
