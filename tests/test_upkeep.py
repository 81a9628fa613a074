"""Tests for erasure, retention and star schema loads rerun after an interruption. All data is synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweir.plans import star
from logweir.plans.full_run import run_full_load
from logweir.plans.retention import archive_expired_days
from logweir.settings import RetentionSettings
from logweir.sources.lake import Lake
from logweir.sources.warehouse import FolderWarehouse
from logweir.tables import CLEANSED, CURATED, LAYERS, RAW, REQUEST_FACTS
from tests.compare import to_multiset, content
from tests.made_up import detail, make_df
from tests.outages import stopped_after


@pytest.fixture
def filled(spark, settings, lake, loaded_lake) -> Lake:
    run_full_load(spark, replace(settings, log_folder=f"{loaded_lake.root}/logs"))
    return lake


def list_data_files(lake: Lake, pattern: str = "*") -> set[Path]:
    return set(Path(lake.root).rglob(f"{pattern}/part-*"))


def test_expired_partitions_are_archived_exactly_once(spark, settings, filled):
    archive = replace(
        settings, retention=RetentionSettings(f"{filled.root}/archive")
    ).open_archive(spark)
    rows_before = [to_multiset(filled.read(table)) for table in LAYERS]
    retained_files = list_data_files(filled, "log_date=2024-*")
    with stopped_after(Lake, "append", RAW):
        archive_expired_days(filled, archive, date(2024, 1, 1))
    archive_expired_days(filled, archive, date(2024, 1, 1))
    assert [
        to_multiset(filled.read(table)) + to_multiset(archive.read(table))
        for table in LAYERS
    ] == rows_before
    assert [archive.read(table).count() for table in LAYERS] == [3, 2, 2]
    assert list_data_files(filled, "log_date=2024-*") == retained_files
    with pytest.raises(ValueError, match="of its own"):
        archive_expired_days(filled, filled, date.max)


def test_surrogate_keys_are_stable_across_loads_despite_hash_collisions(
    spark, lake, monkeypatch
):
    def collide_on_first_attempt(text: str, attempt: int = 0):
        return original_id_fn(text, attempt) if attempt else F.lit(2**40)

    original_id_fn = star.drawn_id
    monkeypatch.setattr(star, "drawn_id", collide_on_first_attempt)
    first_batch_df = make_df(
        spark, CURATED.name, [detail(1, agent=None), detail(2, agent="")]
    )
    second_batch_df = make_df(
        spark,
        CURATED.name,
        [detail(3, agent=None), detail(4, agent=""), detail(5, agent="new")],
    )
    star.load_star(lake, first_batch_df, "first")
    with stopped_after(FolderWarehouse, "write", REQUEST_FACTS):
        star.load_star(lake, second_batch_df, "second")
    assert star.load_star(lake, second_batch_df, "second") and not star.load_star(
        lake, second_batch_df, "second"
    )
    facts = sorted(star.read_star_schema(lake).collect())
    assert [row.user_agent for row in facts] == [None, "", None, "", "new"]
    assert (
        len({row.agent_id for row in facts})
        == len({(row.agent_id, row.user_agent) for row in facts})
        == 3
    )
