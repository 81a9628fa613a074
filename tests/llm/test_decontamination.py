"""Tests for detecting and removing benchmark contamination in documents."""

from itertools import combinations

import pytest

from logweir.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from logweir.llm.trials import benchmark_contamination
from tests.llm.brute_force import tokens
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    edge_case_documents,
    check_and_drop_conflicting_columns,
    prose,
)
from tests.llm.plain_sql import run_corpus_sql


def make_benchmark(spark, texts):
    return documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(text: str, item: str) -> list[tuple[int, int]]:
    """Return the maximal matching token spans for every alignment of the benchmark item with the text."""
    doc_tokens = tokens(text)
    item_tokens = tokens(item)
    overlaps = []
    for offset in (
        range(-len(item_tokens), len(doc_tokens)) if len(item_tokens) >= 7 else ()
    ):
        lower, upper = max(offset, 0), min(len(doc_tokens), offset + len(item_tokens))
        mismatches = [
            lower <= i < upper and doc_tokens[i] != item_tokens[i - offset]
            for i in range(len(doc_tokens))
        ]
        spans = [
            (start, end)
            for start in range(lower, upper)
            for end in range(start + min(13, len(item_tokens)), upper + 1)
            if sum(mismatches[start:end]) <= 2 * (len(item_tokens) >= 13)
        ]
        overlaps += [
            span
            for span in spans
            if sum(start <= span[0] and span[1] <= end for start, end in spans) == 1
        ]
    return overlaps


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_finds_all_overlaps_regardless_of_substitution_positions(spark, no_broadcasts):
    items = [prose("a", 13), prose("b", 30), prose("c", 8), prose("d", 5), "la " * 14]
    texts = [
        f"x y {replace_words(items[0], positions)} z"
        for positions in combinations(range(13), 2)
    ]
    texts += [
        replace_words(items[0], (0, 1, 2)),
        replace_words(items[1], (3, 9, 15, 21, 27)),
        replace_words(items[2], (7,)),
    ]
    reformatted_item = items[1].upper().replace(" ", ",\n")
    texts += [
        f"{items[1][:110]} {prose(1)} {reformatted_item}",
        f"{items[2]} {items[3]}",
        prose(2),
    ]
    texts += [
        " ".join(items[0].split()[:6]),
        " ".join(items[0].split()[6:]),
        "la " * 16,
    ]
    actual = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), make_benchmark(spark, items)
    ).collect()
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in brute_force_overlaps(text, item)
    ]
    assert len(expected) > 85 and sorted(map(tuple, actual)) == sorted(expected)


def test_flags_documents_with_benchmark_ngram_overlap(spark, shop_snapshot, corpus):
    def get_ngrams(text: str, n: int) -> set[tuple]:
        words = tokens(text)
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(*(get_ngrams(item, n) for item in items))
        return {
            doc_id
            for doc_id, text in corpus.items()
            if get_ngrams(text, n) & benchmark_ngrams
        }

    items = run_corpus_sql("FROM benchmark", shop_snapshot)["text"].to_pylist()
    report = benchmark_contamination(spark, shop_snapshot).collect()
    assert len(report) == len(corpus)
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in report if row.contaminated}
        <= find_overlapping_doc_ids(4)
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("1111111",))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark_df = make_benchmark(
        spark, [None, "", LONG_TEXT, prose("no id"), prose("no id")]
    )
    clean_rows = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (3, 7)]
    assert check_and_drop_conflicting_columns(
        drop_contaminated(edge_case_documents(spark), benchmark_df)
    ) == sorted_tuples(clean_rows)
    report = contamination_report(
        edge_case_documents(spark), make_benchmark(spark, [])
    ).collect()
    assert sorted_tuples(report) == sorted_tuples(
        (row[0], False, 0, 0) for row in EDGE_CASE_ROWS
    )
