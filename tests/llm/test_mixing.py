"""Tests for weighted source mixing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.llm.mixing import Mixture, mix_sources, plan_mix
from logweir.llm.trials import TRAINING_MIX, source_mix
from logweir.session import session_setting
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    edge_case_documents,
    check_and_drop_conflicting_columns,
    prose,
)

# Four sources with 100, 1,000, 500 and 400 words, weighted 3, 1, 2 and 3 respectively.
SOURCES = ["Z"] * 5 + ["a"] * 50 + ["é"] * 25 + [None] * 20
ROWS = [
    (n, prose(n, 20).replace(" ", "\n ", 3), "en", source)
    for n, source in enumerate(SOURCES)
]


def test_source_shortfall_is_redistributed_by_weight(spark):
    plan_df = plan_mix(
        documents(spark, ROWS), Mixture((3, 1, 2), scale=1.2, max_epochs=2)
    )
    totals = plan_df.groupBy("source").agg(F.max("target"), F.sum("taken")).collect()
    expected = {"Z": 200, "a": 1400 / 3, "é": 2800 / 3, None: 800}
    assert {source: target for source, target, _ in totals} == pytest.approx(expected)
    assert all(taken == round(target) for _, target, taken in totals)


def test_corpus_cutoffs_match_sequential_running_sum(spark, shop_snapshot, corpus):
    plan = source_mix(spark, shop_snapshot).collect()
    rows_by_source = defaultdict(list)
    assert {row.doc_id: row.size for row in plan} == {
        n: len(text.encode().split()) for n, text in corpus.items()
    }
    for row in sorted(plan, key=lambda row: row.offset):
        rows_by_source[row.source].append(row)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    for rows in rows_by_source.values():
        offset, (epochs, remainder) = 0, divmod(
            int(rows[0].target + 0.5), sum(row.size for row in rows)
        )
        for row in rows:
            assert (row.offset, row.taken) == (
                offset,
                epochs * row.size + min(row.size, max(remainder - offset, 0)),
            )
            assert row.taken <= 2 * row.size
            offset += row.size


def test_mix_matches_planned_word_counts_regardless_of_partitioning(
    spark, no_broadcasts
):
    mixture = Mixture({"a": 1, "Z": 1, None: 1.3}, scale=0.4)
    docs_df = documents(spark, ROWS)
    planned_counts = {
        row.doc_id: row.taken
        for row in plan_mix(docs_df, mixture).collect()
        if row.taken
    }
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        mixed_rows = mix_sources(
            docs_df.repartition(5).withColumn("n_chars", F.length("text")),
            mixture,
            "epoch",
        ).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert (
            ROWS[row.doc_id][1].startswith(row.text)
            and row.n_chars == len(row.text)
            and row.source != "é"
        )
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == planned_counts and any(
        count % 20 for count in word_counts.values()
    )
    assert (
        len({(row.doc_id, row.epoch) for row in mixed_rows})
        == len(mixed_rows)
        > len(word_counts)
    )


def test_handles_edge_case_documents(spark):
    actual = check_and_drop_conflicting_columns(
        mix_sources(edge_case_documents(spark), Mixture([1], scale=9, max_epochs=2))
    )
    assert actual == sorted_tuples(
        2 * [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    )
    plan_df = plan_mix(
        documents(spark, EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[4:6]), TRAINING_MIX
    ).select("doc_id", "taken")
    assert sorted_tuples(plan_df.collect()) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 90),
        (5, 90),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": -1})
