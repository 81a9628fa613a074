"""Test bit-plane operations, Hamming search and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.bit_planes import majority_bits, near_pairs, spanning_forest
from logweir.llm.components import connected_components
from logweir.llm.hamming import HammingSearch
from logweir.llm.text import Tokenizer
from logweir.session import session_setting
from tests.llm.brute_force import hamming_distance, brute_force_components, simhash


def clustered_fingerprints(count: int, num_centers: int, max_flips: int) -> list[int]:
    rng = random.Random(count)
    centers = [rng.getrandbits(64) for _ in range(num_centers)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(count)
    )
    return (
        np.array([rng.choice(centers) ^ mask for mask in flip_masks], np.uint64)
        .view(np.int64)
        .tolist()
    )


def make_link_predicate(edges):
    undirected_edges = set(map(frozenset, edges))
    return lambda *pair: frozenset(pair) in undirected_edges


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_near_pairs_matches_brute_force_within_each_bucket(radius):
    fingerprints = clustered_fingerprints(330, 3, 6)
    bucket_ends = np.repeat([1, 64, 65, 329, 330], [1, 63, 1, 264, 1])
    actual = sorted(zip(*near_pairs(np.array(fingerprints), bucket_ends, radius)))
    pairs = combinations(range(330), 2)
    assert actual == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


def test_majority_bits_requires_strict_majority():
    rng = random.Random(1)
    counts = [0, 1, 2, 0, 255, 256, 700, 0]
    hash_groups = [[rng.getrandbits(64) | 1 for _ in range(count)] for count in counts]
    actual = majority_bits(np.array(sum(hash_groups, []), np.uint64), np.array(counts))
    assert actual.view(np.uint64).tolist() == [
        simhash(hashes) for hashes in hash_groups
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=25))
def test_spanning_forest_preserves_components_without_redundant_edges(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    forest = [edges[index] for index in spanning_forest(left, right, 12)]
    expected, actual = (
        brute_force_components(range(12), make_link_predicate(edge_list))
        for edge_list in (edges, forest)
    )
    assert actual == expected and len(forest) == 12 - len(set(expected.values()))


def test_oversized_buckets_are_split_without_losing_edges(spark):
    fingerprints = sorted(set(clustered_fingerprints(500, 2, 4)))
    labels = [
        None if fingerprint % 3 else fingerprint % 2 for fingerprint in fingerprints
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints, "label": labels})
    )
    search = HammingSearch(radius=2, max_bucket=16)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        spanning_edges = set(
            map(frozenset, search.spanning_links(fingerprints_df).collect())
        )
        cross_label_edges = set(
            map(frozenset, search.links_across(fingerprints_df).collect())
        )
    all_edges = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= 2
    }
    assert spanning_edges <= all_edges
    assert brute_force_components(
        fingerprints, make_link_predicate(spanning_edges)
    ) == brute_force_components(fingerprints, make_link_predicate(all_edges))
    label_by_fingerprint = dict(zip(fingerprints, labels))
    assert cross_label_edges == {
        pair
        for pair in all_edges
        if set(map(label_by_fingerprint.get, pair)) not in ({0}, {1})
    }


def test_connected_components_of_long_chain_and_star(spark, no_broadcasts):
    edges = (
        [(n, n + 1) for n in range(3000)]
        + [(-1, -n) for n in range(2, 300)]
        + [(0, 1), (9999, 9999)]
    )
    components = dict(
        connected_components(
            spark.createDataFrame(pa.table(list(zip(*edges)), ["left", "right"]))
        ).collect()
    )
    assert components == dict.fromkeys(range(3001), components[0]) | dict.fromkeys(
        range(-299, 0), components[-1]
    )
    assert components[0] >= 0 > components[-1]


def test_tokenizer_ignores_case_and_punctuation_across_scripts():
    texts = pa.array(["L’Été—ici, 2024!", None, "日本 x語y", "", "ΟΔΟΣ οδος"])
    tokens = [text.decode().split() for text in Tokenizer().spaced(texts)]
    assert tokens == [
        ["l", "été", "ici", "2024"],
        [],
        ["日", "本", "x", "語", "y"],
        [],
        ["οδοσ", "οδοσ"],
    ]
