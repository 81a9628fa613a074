"""End-to-end tests for the corpus pipeline, and empty-input tests for every operator."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from logweir.llm import trials
from logweir.llm.licenses import scan_licenses
from logweir.session import run_concurrently
from logweir.sources.scratch import materialize
from logweir.sources.snapshot import table_location
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    PAGES_SCHEMA,
    documents,
    edge_case_documents,
    check_and_drop_conflicting_columns,
    table,
)
from tests.llm.plain_sql import run_corpus_sql


def test_pipeline_produces_balanced_shards_of_cleaned_corpus(
    spark, shop_snapshot, corpus
):
    rows = corpus_pipeline.run(spark, shop_snapshot).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    shard_sizes = Counter()
    for row in rows:
        assert corpus[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        shard_sizes[row.shard] += len(row.text.encode()) + 1
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.02
    )
    texts = [corpus[doc_id] for doc_id in doc_counts]
    assert set(doc_counts.values()) == {1, 2} and len(corpus) / 2 < len(texts) == len(
        set(texts)
    )
    benchmark_items = run_corpus_sql("FROM benchmark", shop_snapshot)[
        "text"
    ].to_pylist()
    assert not any(item in text for item in benchmark_items for text in texts)
    low_quality_ids = run_corpus_sql("FROM labels WHERE quality = 0", shop_snapshot)[
        "doc_id"
    ].to_pylist()
    assert len(doc_counts.keys() & low_quality_ids) < len(low_quality_ids) / 10


def test_all_stages_handle_edge_case_documents(spark, shop_snapshot):
    docs_df = edge_case_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, shop_snapshot))
    actual = {
        (doc_id, text[:30])
        for doc_id, text, *_ in check_and_drop_conflicting_columns(
            docs_df, "shard", "slot"
        )
    }
    assert actual == {(n, text[:30]) for n, text, *_ in EDGE_CASE_ROWS[3:8]}


def test_empty_tables_produce_empty_results(spark, tmp_path):
    snapshot = str(tmp_path)
    docs_df = documents(spark, [])
    benchmark_df = docs_df.withColumnRenamed("doc_id", "item_id")
    for name, df in {
        "documents": docs_df,
        "benchmark": benchmark_df,
        "pages": table(spark, PAGES_SCHEMA, []),
    }.items():
        df.write.parquet(table_location(snapshot, name))
    jobs = [
        corpus_pipeline.run,
        trials.personal_data_surrogates,
        trials.benchmark_contamination,
        trials.simhash_groups,
        trials.source_mix,
        trials.quality_verdicts,
        trials.warc_round_trip,
        trials.url_verdicts,
        trials.deduplicated_lines,
        lambda *_: scan_licenses(docs_df.withColumnRenamed("source", "path")),
    ]
    assert not any(
        run_concurrently(
            spark,
            *(partial(lambda job: job(spark, snapshot).collect(), job) for job in jobs)
        )
    )
