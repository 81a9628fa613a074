"""Tests for PageRank and click depth against Python reference implementations."""

import random
from collections import Counter

import pytest

from logweir.operators.layers import to_raw
from logweir.reports import link_graph
from logweir.sources.snapshot import read_table
from tests.compare import to_multiset
from tests.made_up import make_lines_df, log_line

SITE_URL = "https://shop.example"
Links = set[tuple[str, str]]


def collect_links(spark, snapshot: str) -> Links:
    rows = (
        read_table(spark, snapshot, "raw_log_details")
        .select("referrer", "request")
        .dropna()
        .collect()
    )
    links = {
        (referrer.removeprefix(SITE_URL).split("?")[0], request.split("?")[0])
        for referrer, request in rows
        if referrer.startswith(f"{SITE_URL}/") and request.startswith("/")
    }
    return {(source, target) for source, target in links if source != target}


def assert_ranks(actual_df, links: Links) -> None:
    out_degree = Counter(source for source, _ in links)
    in_degree = Counter(target for _, target in links)
    paths = out_degree.keys() | in_degree.keys()
    scores = {path: 1 / len(paths) for path in paths}
    for _ in range(20):
        dangling_mass = sum(
            score for path, score in scores.items() if not out_degree[path]
        )
        contributions = {path: dangling_mass / len(paths) for path in paths}
        for source, target in links:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            path: 0.15 / len(paths) + 0.85 * contributions[path] for path in paths
        }
    expected = [
        (path, in_degree[path], out_degree[path], pytest.approx(scores[path], 1e-9))
        for path in sorted(paths)
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def assert_depths(actual_df, links: Links) -> None:
    visited, frontier = {"/": (0, None)}, {"/"}
    while frontier:
        frontier_links = sorted(
            (source, target)
            for source, target in links
            if source in frontier and target not in visited
        )
        for source, target in frontier_links:
            visited.setdefault(target, (visited[source][0] + 1, source))
        frontier = {target for _, target in frontier_links}
    paths = sorted({path for link in links for path in link})
    assert sorted(map(tuple, actual_df.collect())) == [
        (path, *visited.get(path, (None, None))) for path in paths
    ]


def test_page_rank(spark, any_snapshot):
    assert_ranks(
        link_graph.page_rank_by_referrer(spark, any_snapshot),
        collect_links(spark, any_snapshot),
    )


def test_click_depth(spark, any_snapshot):
    assert_depths(
        link_graph.click_depth(spark, any_snapshot), collect_links(spark, any_snapshot)
    )


def test_page_rank_with_sharded_hub_and_no_dangling_nodes(spark):
    rng = random.Random(5)
    links = {("/", f"/{n}") for n in range(60)} | {
        (f"/{n}", f"/{(n + rng.randint(1, 9)) % 60}") for n in range(60)
    }
    links_df = spark.createDataFrame(sorted(links), "source string, target string")
    assert_ranks(link_graph.page_rank(links_df, links_per_shard=7), links)


def test_click_depth_on_long_chain_with_cycles_and_unreachable_node(spark):
    chain = ["/", *(f"/{n}" for n in range(11))]
    links = {
        *zip(chain, chain[1:]),
        *zip(chain[3:], chain),
        ("/", "/é"),
        ("/é", "/1"),
        ("/island", "/5"),
    }
    links_df = spark.createDataFrame(sorted(links), "source string, target string")
    assert_depths(link_graph.shortest_paths_from(links_df), links)


def test_extracts_links_for_hyphenated_hostname(spark):
    line = log_line(request="GET /a").replace(
        '"-"', '"https://my-shop.example/?from=mail"', 1
    )
    assert to_multiset(
        link_graph.extract_links(
            to_raw(make_lines_df(spark, [line])), "my-shop.example"
        )
    ) == {("/", "/a"): 1}
