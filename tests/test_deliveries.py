"""Tests for interrupted, completed and replayed changes to stored tables. All rows are synthetic."""

from datetime import date

import pytest

from logweir.functions.times import DAY
from logweir.plans.compaction import compact, get_partition_file_stats
from logweir.sources.journal import Journal
from logweir.sources.lake import Lake
from logweir.sources.snapshot import read_table
from logweir.tables import ACROSS_DEVICE, CLEANSED, CURATED, PER_DEVICE
from tests.compare import to_multiset, content
from tests.made_up import detail, make_df

INVALID_TIMESTAMP_ROW = (
    9,
    "10.0.0.9",
    "01/01/2024 24:00:00",
    "GET",
    "/",
    "200",
    None,
    None,
    "N",
)


def request(
    row_id: int, client: str | None, second: int | None, method: str = "GET"
) -> tuple:
    return detail(row_id, client, second, method, status="200")


def get_partition_files(lake: Lake, day: date) -> set[str]:
    return {path for path in lake.read(CURATED).inputFiles() if day.isoformat() in path}


@pytest.fixture
def delivery(spark):
    rows = [
        request(1, None, 0),
        request(2, "b", 1, "POST"),
        request(3, "b", 1, "POST"),
        request(4, "a", DAY),
    ]
    return make_df(spark, CLEANSED.name, [*rows, request(5, "c", None)])


def test_compaction_merges_files_toward_target_size(spark, lake, shop_snapshot):
    curated_df = read_table(spark, shop_snapshot, CURATED.name)
    target_bytes = 15_000
    lake.overwrite(CURATED, curated_df.repartition(4))
    stats_before = get_partition_file_stats(lake, CURATED).collect()
    compact(lake, CURATED, target_bytes)
    stats_after = get_partition_file_stats(lake, CURATED).collect()
    assert (
        len(stats_after)
        < sum(partition.files for partition in stats_after)
        < sum(partition.files for partition in stats_before)
    )
    assert all(
        partition.files <= -(-partition.bytes // target_bytes)
        for partition in stats_after
    )
    assert to_multiset(lake.read(CURATED).select(*CURATED.columns)) == to_multiset(
        curated_df
    )


def test_compacting_unpartitioned_or_empty_table_leaves_no_pending_journal_entry(lake):
    with pytest.raises(ValueError, match="no partitions"):
        compact(lake, ACROSS_DEVICE)
    compact(lake, CURATED)
    assert Journal(lake).unfinished() is None
