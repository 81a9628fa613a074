"""Tests for shuffle volume, output size and rows per task. All data is synthetic."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from logweir.mock.logs import write_grown_log
from logweir.operators import ordering
from logweir.plans import trials
from logweir.plans.full_run import run_full_load
from logweir.settings import MockTrafficSettings, Settings
from logweir.sources.files import read_log_files
from logweir.sources.lake import Lake
from logweir.sources.snapshot import table_location
from logweir.tables import CLEANSED, CURATED, RAW
from tests.compare import (
    assert_csv_matches_lake,
    assert_warehouse_matches_lake,
    to_multiset,
)
from tests.made_up import make_lines_df, log_line, write_log
from tests.outages import stopped_after


@pytest.fixture
def raw(spark) -> DataFrame:
    """Return 3,000 requests from 10 clients, each request appearing twice, with 80% on a single day."""
    return spark.range(6000).selectExpr(
        "id AS row_id",
        "concat('10.0.0.', id % 10) AS client_ip",
        "concat(if(id % 5 = 0, '01', '02'), '/Jan/2024:10:00:00') AS datetime",
        "'GET' AS method",
        "concat('/item/', id % 3000) AS request",
        *(
            f"'1' AS {name}"
            for name in ("status_code", "size", "referrer", "user_agent")
        ),
    )


def get_file_extensions(folder: object) -> set[str]:
    files = Path(str(folder).removeprefix("file:")).rglob("part-*")
    return {file.name.rpartition("c000.")[2] for file in files}


@pytest.mark.parametrize(
    ("from_bytes", "ending"), [(1000, "csv.gz"), (float("inf"), "csv")]
)
def test_large_table_and_its_copies_are_compressed(
    spark, settings, raw, from_bytes, ending
):
    lake = replace(settings, gzip_csv_from_bytes=from_bytes).open_lake(spark)
    lake.publish(RAW, raw.replace("GET", ' "two,\nlines" é'))
    assert get_file_extensions(lake.csv_folder(RAW)) == {ending}
    assert (
        get_file_extensions(lake.location_of(RAW))
        == get_file_extensions(settings.warehouse.folder)
        == {"zstd.parquet"}
    )
    assert_csv_matches_lake(lake, RAW)
    assert_warehouse_matches_lake(lake, RAW)


def test_generated_log_is_gzipped_and_matches_uncompressed_output(spark, tmp_path):
    sample_df = make_lines_df(spark, [log_line(f"10.0.{n}.1") for n in range(50)])
    traffic_settings = MockTrafficSettings("unread")
    for extension, case_settings in {
        "txt.gz": traffic_settings,
        "txt": replace(traffic_settings, gzip=False),
    }.items():
        generated_df = write_grown_log(
            sample_df,
            case_settings,
            str(tmp_path / extension),
            str(tmp_path / "unusable"),
        )
        assert get_file_extensions(tmp_path / extension) == {extension}
    gzipped_lines, plain_lines = (
        to_multiset(read_log_files(spark, str(tmp_path / extension)).select("line"))
        for extension in ("txt.gz", "txt")
    )
    assert (
        gzipped_lines == plain_lines == to_multiset(generated_df.select("line"))
        and gzipped_lines.total() == 100
    )


@pytest.fixture
def busy_day(settings, monkeypatch) -> Settings:
    """Write a single-day log over the per-task row limit: 2,000 requests, each twice, plus one malformed line."""
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_TASK", 200)
    lines = [log_line(f"10.0.{n // 200}.{n % 200}") for n in range(2000)]
    write_log(settings.log_folder, "busy.log", [*lines, "junk", *lines])
    return settings


def assert_cleansed_in_small_tasks(lake: Lake) -> None:
    rows_per_task = Counter(
        row.row_id >> ordering.TASK_ROW_BITS for row in lake.read(CLEANSED).collect()
    )
    assert rows_per_task.total() == 2000 and max(rows_per_task.values()) <= 150


def test_high_volume_day_is_cleansed_in_tasks_of_bounded_size(spark, lake, busy_day):
    run_full_load(spark, busy_day)
    assert_cleansed_in_small_tasks(lake)


def test_resumed_run_cleanses_in_tasks_of_bounded_size(spark, lake, busy_day):
    with stopped_after(Lake, "overwrite_both", CLEANSED):
        run_full_load(spark, busy_day)
    run_full_load(spark, busy_day)
    assert_cleansed_in_small_tasks(lake)
    assert_warehouse_matches_lake(lake, CLEANSED)


def test_cleansing_large_raw_layer_reads_and_writes_gzipped_csv(
    spark, settings, lake, raw, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        trials, "trial_settings", lambda *_: replace(settings, gzip_csv_from_bytes=1000)
    )
    raw.write.parquet(table_location(str(tmp_path), RAW.name))
    cleansed_df = trials.cleansed_layer_load(spark, str(tmp_path))
    assert to_multiset(cleansed_df.select("request")) == {
        (f"/item/{n}",): 1 for n in range(3000)
    }
    assert (
        get_file_extensions(lake.csv_folder(RAW))
        == get_file_extensions(lake.csv_folder(CLEANSED))
        == {"csv.gz"}
    )
    assert_csv_matches_lake(lake, CLEANSED)
