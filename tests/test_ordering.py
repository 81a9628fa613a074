"""Tests for global indexing, lag, row ids and sampling, checked against plain Python."""

import math
import random
from functools import partial
from itertools import pairwise
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from logweir.operators import joins, sampling
from logweir.operators.ordering import with_global_index, with_lag
from logweir.operators.row_ids import MAX_ROW_ID
from logweir.session import session_setting
from logweir.sources.journal import Change, Journal
from logweir.sources.snapshot import read_table
from logweir.tables import CURATED
from tests.made_up import detail, make_df


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def many_tasks(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_global_index_follows_sort_order_across_partitions(spark, many_tasks):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 11)
    )
    result = with_global_index(
        df, [F.asc_nulls_last("key"), "id"], "position"
    ).collect()
    sorted_rows = sorted(
        result, key=lambda row: (row.key is None, row.key or 0, row.id)
    )
    assert [row.position for row in sorted_rows] == list(range(3000))


@pytest.mark.parametrize("crowded_rows", [100, 1_000_000])
def test_lag_returns_previous_row_with_and_without_skew_splitting(
    spark, many_tasks, crowded_rows
):
    rng = random.Random(4)
    rows = [
        (rng.choice(["busy", None, f"quiet {rng.randrange(40)}"]), rng.randrange(50), n)
        for n in range(3000)
    ]
    expected, last_id_by_group = {}, {}
    for group, _, row_id in sorted(rows, key=lambda row: row[1:]):
        expected[row_id], last_id_by_group[group] = last_id_by_group.get(group), row_id
    visits = spark.createDataFrame(rows, "visitor string, second int, id int")
    result = with_lag(visits, ["visitor"], ["second", "id"], ["id"], crowded_rows)
    assert sorted(result.select("id", "previous.id").collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("stored", [[], [-5], [0, 7, 2**40], [0, 2, 3, MAX_ROW_ID]])
def test_new_ids_are_unique_and_do_not_collide_with_stored_ids(spark, lake, stored):
    def assign_ids(names: str, change: Change) -> None:
        df = (
            spark.range(1)
            .select(F.explode(F.lit(list(names))).alias("name"))
            .repartition(2)
        )
        staged.extend(change.stage_with_ids("rows", lambda: df).collect())
        lake.append(
            CURATED,
            lake.placed(
                CURATED,
                make_df(spark, CURATED.name, [detail(row.row_id) for row in staged]),
            ),
        )

    staged = []
    lake.overwrite(CURATED, make_df(spark, CURATED.name, map(detail, stored)))
    for names in ("ab", "c"):
        Journal(lake).apply(names, partial(assign_ids, names))
    assert sorted(row.name for row in staged) == ["a", "b", "c"]
    assert len({row.row_id for row in staged} | set(stored)) == 3 + len(stored)


@pytest.mark.parametrize("probe_rows", [2, joins.MAX_BROADCAST_HASHES + 1])
def test_join_prefilter_keeps_every_match(spark, probe_rows):
    large_df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "key string")
    probe_df = spark.createDataFrame([("a",), (None,)], "key string")
    retained_keys = [
        row.key
        for row in joins.prefilter_for_join(
            large_df, probe_df, ["key"], probe_rows
        ).collect()
    ]
    assert retained_keys.count("a") == 2 and None in retained_keys
    assert [
        row.key
        for row in joins.exclude_matching_keys(large_df, probe_df, ["key"]).collect()
    ] == ["b"]


@pytest.mark.parametrize("count", [0, 1, 500, 4999, 5000, 6000])
def test_exact_sample_has_requested_size_regardless_of_partitioning(spark, count):
    sampled_ids = collect_sorted_ids(
        sampling.sample_exactly(spark.range(5000, numPartitions=1), count, ["id"])
    )
    assert len(sampled_ids) == len(set(sampled_ids)) == min(count, 5000)
    assert (
        collect_sorted_ids(
            sampling.sample_exactly(spark.range(5000).repartition(7), count, ["id"])
        )
        == sampled_ids
    )


def test_lowest_n_condition_handles_values_skewed_into_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MAX_SORTED_CANDIDATES", 10)
    df = spark.range(400)
    sort_key = F.col("id") % 100 - 50
    sampled_ids = collect_sorted_ids(
        df.filter(sampling.lowest_n_condition(df, 123, sort_key, ["id"]))
    )
    assert sampled_ids == sorted(
        sorted(range(400), key=lambda row_id: (row_id % 100, row_id))[:123]
    )


def test_samples_are_uniform_and_depend_on_seed(spark):
    df = spark.range(20_000)
    for sample in (
        sampling.sample_one_in(df, 10, ["id"]),
        sampling.sample_exactly(df, 2000, ["id"]),
    ):
        sampled_ids = set(collect_sorted_ids(sample))
        for group in (
            range(20_000),
            range(5000),
            range(0, 20_000, 10),
            range(19_000, 20_000),
        ):
            assert abs(
                len(sampled_ids.intersection(group)) - len(group) / 10
            ) <= 5 + 1.5 * math.sqrt(len(group))
    assert collect_sorted_ids(
        sampling.sample_one_in(df, 10, ["id"], seed=1)
    ) != collect_sorted_ids(sampling.sample_one_in(df, 10, ["id"]))


def test_random_positions_are_a_deterministic_permutation(spark):
    def collect_positions(df) -> list[int]:
        return [
            row.new_position
            for row in sorted(sampling.with_random_position(df, ["id"]).collect())
        ]

    positions = collect_positions(spark.range(4000))
    assert sorted(positions) == list(range(4000))
    assert abs(correlation(range(4000), positions)) <= 5 / math.sqrt(4000)
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert collect_positions(spark.range(4000).repartition(5)) == positions


def test_log_is_shuffled_and_sampled_globally(spark, shop_snapshot):
    lines = dict(
        read_table(spark, shop_snapshot, "access_lines")
        .select("line_id", "line")
        .collect()
    )
    shuffled, tenth_sample, exact_sample = (
        job(spark, shop_snapshot).collect()
        for job in (
            sampling.shuffle_log,
            sampling.sample_tenth,
            sampling.sample_exact_n,
        )
    )
    assert sorted(row.new_position for row in shuffled) == list(range(len(lines)))
    ascending_pairs = sum(
        a.new_position < b.new_position for a, b in pairwise(sorted(shuffled))
    )
    assert ascending_pairs == pytest.approx(len(lines) / 2, rel=0.1)
    assert (
        len(tenth_sample) == pytest.approx(len(lines) / 10, rel=0.15)
        and len(exact_sample) == 500
    )
    for rows in (shuffled, tenth_sample, exact_sample):
        assert len({row.line_id for row in rows}) == len(rows) and all(
            row.line == lines[row.line_id] for row in rows
        )
