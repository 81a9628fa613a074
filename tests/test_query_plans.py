"""Tests for query plan properties that determine job performance on large logs."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from logweir.operators import joins
from logweir.operators.hourly import count_per_device
from logweir.operators.layers import deduplicate_hot_keys
from logweir.operators.parsing import parse_lines
from logweir.operators.timeline import timed_requests
from logweir.reports import journeys
from logweir.session import session_setting
from logweir.sources import lake as lake_module
from logweir.sources.snapshot import read_table
from logweir.tables import CLEANSED, RAW, SEEN_MESSAGES

# The JVM does not JIT-compile methods larger than this many bytes, so they run about ten times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys) -> Callable:
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.fixture
def flooded_raw(spark) -> DataFrame:
    """Build skewed synthetic data: 1,000 rows for one client, 1,000 with null client and time, and 1,000 unique."""
    return spark.range(3000).selectExpr(
        "id AS row_id",
        "CASE id % 3 WHEN 0 THEN '10.0.0.1' WHEN 2 THEN concat('host', id) END AS client_ip",
        "if(id % 3 = 1, NULL, '01/Jan/2024:10:00:00') AS datetime",
        "if(id = 2997, 'HEAD', 'GET') AS method",
        *(
            f"'1' AS {name}"
            for name in ("request", "status_code", "size", "referrer", "user_agent")
        ),
    )


def test_hot_keys_are_deduplicated_before_bucketing(flooded_raw):
    assert {row.row_id for row in deduplicate_hot_keys(flooded_raw, 500).collect()} == {
        0,
        1,
        2997,
        *range(2, 3000, 3),
    }
    assert deduplicate_hot_keys(flooded_raw, 2000) is flooded_raw


@pytest.mark.parametrize(
    ("keys", "least_dropped"), [(100, 1.0), (300, 0.98), (3200, 0.45), (3201, 0.0)]
)
def test_join_prefilter_keeps_every_match_regardless_of_saturation(
    spark, monkeypatch, keys, least_dropped
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 100)
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    retained_ids = [
        row.id
        for row in joins.prefilter_for_join(
            df, df.filter(f"id < {keys}"), ["key"], keys
        ).collect()
    ]
    assert sorted(retained_ids)[:keys] == list(range(keys))
    assert 20_000 - len(retained_ids) >= least_dropped * (20_000 - keys)


def test_large_batch_prefilters_hour_with_few_late_rows_before_shuffle(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_BROADCAST_HASHES", 10)
    stored = spark.range(300).selectExpr(
        "0L AS msg_partition", "id AS msg_offset", "id div 100 AS slot"
    )
    lake.append(SEEN_MESSAGES, stored)
    matches = lake.possible_matches(
        SEEN_MESSAGES,
        stored.filter("id = 7 OR id >= 250"),
        ["msg_offset"],
        {0: 1, 2: 50},
    )
    assert sorted(row.msg_offset for row in matches.collect()) == [7, *range(200, 300)]


def test_hourly_counts_read_three_columns_and_shuffle_once(
    spark, shop_snapshot, plan_of
):
    plan = plan_of(
        count_per_device(
            timed_requests(read_table(spark, shop_snapshot, "curated_log_details"))
        )
    )
    assert "ReadSchema: struct<client_ip:string,datetime:string,method:string>" in plan
    assert count_operators("Exchange", plan) == 1


def test_page_transitions_and_totals_share_one_scan(spark, shop_snapshot, plan_of):
    assert (
        count_operators(
            "Scan parquet", plan_of(journeys.page_transitions(spark, shop_snapshot))
        )
        == 1
    )
