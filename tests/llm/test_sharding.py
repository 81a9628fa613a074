"""Tests for shard transfer planning and the resulting file rewrites."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.llm import sharding
from logweir.llm.sharding import (
    ShardSet,
    balanced_capacities,
    reshard,
    write_balanced_shards,
    write_shards,
)
from logweir.llm.transfers import plan_transfers
from logweir.llm.trials import read_corpus_table, shard_index
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    edge_case_documents,
    check_and_drop_conflicting_columns,
    prose,
)

AMOUNTS = st.lists(st.integers(0, 50), min_size=1, max_size=7)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(AMOUNTS, AMOUNTS, st.lists(st.sampled_from("abc"), min_size=7, max_size=7))
def test_transfer_plan_minimizes_moved_and_cross_zone_bytes(sizes, capacities, zones):
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    old_sizes = Counter(dict(enumerate(sizes)))
    new_capacities = Counter(dict(enumerate(capacities)))
    plan = plan_transfers(old_sizes, capacities, dict(enumerate(zones)))
    bytes_sent = Counter()
    bytes_received = Counter()
    zone_surplus = Counter()
    for transfer in plan:
        bytes_sent[transfer.old] += transfer.size
        bytes_received[transfer.new] += transfer.size
    for shard, zone in enumerate(zones):
        zone_surplus[zone] += old_sizes[shard] - new_capacities[shard]
    assert bytes_sent == old_sizes and bytes_received <= new_capacities
    assert (
        sum(size for source, target, size in plan if source != target)
        == (old_sizes - new_capacities).total()
    )
    assert (
        sum(size for source, target, size in plan if zones[source] != zones[target])
        == (+zone_surplus).total()
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="must hold 10 bytes"):
        plan_transfers({0: 10}, [4, 5])


def test_adding_shards_moves_only_surplus_and_reuses_unaffected_files(
    spark, shop_snapshot, corpus, tmp_path
):
    old_shards = write_shards(
        read_corpus_table(spark, shop_snapshot), 5, f"{tmp_path}/old é"
    )
    capacities = balanced_capacities(old_shards, 8)
    new_shards = reshard(old_shards, capacities, f"{tmp_path}/new")
    assert (
        ShardSet.open(spark, f"{tmp_path}/new") == new_shards
        and len(set(old_shards.files) & set(new_shards.files))
        > len(old_shards.files) / 3
    )
    old_shard_by_doc = dict(old_shards.read().select("doc_id", "shard").collect())
    new_index = shard_index(new_shards).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in corpus.items()
    ]
    assert sorted(row[:3] for row in new_index) == sorted(expected)
    assert_contiguous_slots(new_index)
    assert [new_shards.sizes()[shard] for shard in range(8)] == pytest.approx(
        capacities, rel=0.05
    )
    moved_bytes = sum(
        row.size for row in new_index if row.shard != old_shard_by_doc[row.doc_id]
    )
    assert moved_bytes == pytest.approx(sum(capacities[5:]), rel=0.03)


def test_duplicates_are_split_across_shards_and_shard_count_can_shrink(spark, tmp_path):
    rows = [(n, prose(n if n % 2 else 0, 10)) for n in range(600)]
    balanced_shards = write_balanced_shards(
        documents(spark, rows), 8, f"{tmp_path}/even"
    )
    assert list(balanced_shards.sizes().values()) == pytest.approx(
        balanced_capacities(balanced_shards, 8), rel=0.05
    )
    total_bytes = balanced_shards.sizes().total()
    merged_shards = reshard(
        balanced_shards, [total_bytes // 4, 0, total_bytes], f"{tmp_path}/fewer"
    )
    assert (
        merged_shards.sizes().keys() == {0, 2}
        and merged_shards.sizes()[0] < 0.26 * total_bytes
    )
    assert sorted_tuples(
        merged_shards.read().select("doc_id", "text").collect()
    ) == sorted_tuples(rows)


def test_oversized_group_is_split_across_files_on_write(spark, tmp_path):
    duplicates_df = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 999).alias("text")
    )
    files = write_shards(
        duplicates_df, 2, f"{tmp_path}/shards", file_bytes=200_000
    ).files
    assert [file.size for file in files] == pytest.approx([200_000] * 10, rel=0.25)


def test_handles_edge_case_documents(spark, tmp_path):
    docs_df = edge_case_documents(spark).withColumns(
        {"shard": F.lit("old"), "SLOT": F.lit(7)}
    )
    sharded_df = write_balanced_shards(docs_df, 3, str(tmp_path)).read()
    assert check_and_drop_conflicting_columns(
        sharded_df.drop("shard", "slot")
    ) == sorted_tuples(EDGE_CASE_ROWS)
    assert_contiguous_slots(sharded_df.select("shard", "slot").collect())


def test_reads_files_in_multiple_scans_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    shards = write_shards(
        documents(spark, [(n, prose(n)) for n in range(100)]),
        4,
        str(tmp_path / "shards"),
    )
    single_scan_rows = sorted(shards.read().collect())
    monkeypatch.setattr(sharding, "_FILES_PER_SCAN", 3)
    multi_scan_df = shards.read()
    multi_scan_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(shards.files) == 8
        and plan.count("Exchange") == plan.count("BroadcastExchange") == 3
    )
    assert (
        len(single_scan_rows) == 100
        and sorted(multi_scan_df.collect()) == single_scan_rows
    )
