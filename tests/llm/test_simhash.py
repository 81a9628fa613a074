"""Tests for SimHash near-duplicate detection."""

import re

import xxhash

from logweir.llm.simhash import drop_near_duplicates, near_duplicate_groups
from logweir.llm.trials import simhash_groups
from tests.llm.brute_force import hamming_distance, brute_force_components, simhash
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    edge_case_documents,
    check_and_drop_conflicting_columns,
    prose,
    replace_word,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    return simhash(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    )


def min_doc_id_by_component(fingerprints: dict[int, int]) -> dict[int, int]:
    components = brute_force_components(
        fingerprints,
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 2,
    )
    return {doc_id: min(component) for doc_id, component in components.items()}


def test_corpus_groups_match_brute_force(spark, shop_snapshot, corpus):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in corpus.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", canonical_id)
        for doc_id, canonical_id in min_doc_id_by_component(fingerprints).items()
    ]
    assert sorted_tuples(
        simhash_groups(spark, shop_snapshot).collect()
    ) == sorted_tuples(expected)


def test_keeps_one_document_per_near_duplicate_group(spark, no_broadcasts):
    texts = {n: replace_word(prose("crowd", 900), n, "other") for n in range(120)} | {
        500: prose(1),
        501: prose(1).upper(),
    }
    canonical_ids = set(
        min_doc_id_by_component(
            {doc_id: fingerprint(text) for doc_id, text in texts.items()}
        ).values()
    )
    assert len(canonical_ids) < 40 and 501 not in canonical_ids
    deduplicated_rows = drop_near_duplicates(documents(spark, texts.items())).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(canonical_ids)


def test_handles_edge_case_documents(spark):
    actual = near_duplicate_groups(edge_case_documents(spark)).collect()
    expected = [
        (doc_id, fingerprint(text), doc_id if fingerprint(text) else 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(
        (doc_id, signed_hash % 2**64, canonical_id)
        for doc_id, signed_hash, canonical_id in actual
    ) == sorted_tuples(expected)
    assert check_and_drop_conflicting_columns(
        drop_near_duplicates(edge_case_documents(spark))
    ) == sorted_tuples(EDGE_CASE_ROWS[n] for n in (0, 3, 4, 6, 7, 9))
