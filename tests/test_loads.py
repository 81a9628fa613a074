"""Tests for full loads and incremental file loads, including failure recovery. All log lines are synthetic."""

from dataclasses import replace

import pytest
from logweir.plans.file_loads import load_new_files
from logweir.plans.full_run import StepFailedError, row_counts, run_full_load
from logweir.quality.copies import audit_copies
from logweir.sources.files import read_csv
from logweir.sources.lake import Lake
from logweir.tables import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    FILE_LEDGER,
    MAIN_TABLES,
    PER_DEVICE,
    RAW,
    RAW_REJECTS,
)
from tests.compare import (
    assert_csv_matches_lake,
    assert_warehouse_matches_lake,
    to_multiset,
    content,
)
from tests.made_up import LOG_FILES, write_log
from tests.outages import stopped_after


def test_full_load_counts_each_request_once(loaded_lake):
    assert dict(row_counts(loaded_lake).collect()) == dict(
        zip((table.name for table in MAIN_TABLES), (12, 6, 6, 5, 4))
    )
    assert [row[1:] for row in sorted(loaded_lake.read(ACROSS_DEVICE).collect())] == [
        ("12/31/2023 23", 1, 1, 0, 1),
        ("01/01/2024 00", 2, 1, 1, 0),
        ("01/01/2024 01", 1, 0, 0, 0),
        ("01/02/2024 00", 1, 1, 0, 0),
    ]
    assert content(loaded_lake, RAW_REJECTS) == {
        ("junk", None, None, None, None, None, "NA", None, "bad_time"): 1
    }


def test_per_device_ids_increase_chronologically_across_years(loaded_lake):
    hours = [row.day_hour for row in sorted(loaded_lake.read(PER_DEVICE).collect())]
    assert hours == [
        "12/31/2023 23",
        "01/01/2024 00",
        "01/01/2024 00",
        "01/01/2024 01",
        "01/02/2024 00",
    ]


def test_lake_csv_and_warehouse_have_same_rows_and_ids(spark, loaded_lake):
    assert_warehouse_matches_lake(loaded_lake, *MAIN_TABLES)
    for table in MAIN_TABLES:
        lake_df = loaded_lake.read(table).select(*table.columns)
        assert to_multiset(
            read_csv(spark, table, loaded_lake.csv_folder(table))
        ) == to_multiset(lake_df)


def test_tables_are_queryable_by_catalog_names(spark, loaded_lake):
    actual_df = spark.sql(f"""
        SELECT `referer_present(YorN)` FROM {loaded_lake.database}.cleansed_log_details
        WHERE client_ip IN (SELECT client_ip FROM {loaded_lake.database}.log_agg_per_device LIMIT 10)
    """)
    assert to_multiset(actual_df) == {("N",): 6}


def test_resumed_full_load_skips_completed_layers(spark, settings, lake, loaded_lake):
    settings = replace(settings, log_folder=f"{loaded_lake.root}/logs")
    with stopped_after(Lake, "overwrite_both", CLEANSED):
        run_full_load(spark, settings)
    assert lake.read(CURATED).isEmpty()
    raw_files, cleansed_files = (
        set(lake.read(table).inputFiles()) for table in (RAW, CLEANSED)
    )
    run_full_load(spark, settings)
    assert set(lake.read(RAW).inputFiles()) == raw_files
    assert set(lake.read(CLEANSED).inputFiles()).isdisjoint(cleansed_files)
    for table in MAIN_TABLES:
        assert content(lake, table) == content(loaded_lake, table)


def test_full_load_without_logs_reports_failed_step(spark, settings):
    with pytest.raises(StepFailedError, match=RAW.name):
        run_full_load(spark, settings)


def test_incremental_loads_match_full_load_after_failure(settings, lake, loaded_lake):
    first_file, second_file, third_file = LOG_FILES.items()
    write_log(settings.log_folder, *first_file)
    assert load_new_files(lake, settings.log_folder, MAIN_TABLES) == 1
    write_log(settings.log_folder, *second_file)
    with stopped_after(Lake, "append", CLEANSED):
        load_new_files(lake, settings.log_folder, MAIN_TABLES)
    write_log(settings.log_folder, *third_file)
    assert load_new_files(lake, settings.log_folder, MAIN_TABLES) == 2
    assert load_new_files(lake, settings.log_folder, MAIN_TABLES) == 0
    for table in (*MAIN_TABLES, RAW_REJECTS):
        assert content(lake, table) == content(loaded_lake, table)
    assert_warehouse_matches_lake(lake, *MAIN_TABLES)
    assert_csv_matches_lake(lake, RAW, CLEANSED, CURATED)
    ledger_counts = [row[1:] for row in sorted(content(lake, FILE_LEDGER).elements())]
    assert ledger_counts == [(6, 5, 1, 3, 1), (4, 4, 1, 1, 2), (3, 3, 0, 2, 1)]


def test_incremental_load_retry_after_ledger_write_is_idempotent(settings, lake):
    write_log(settings.log_folder, "a.log", LOG_FILES["a.log"])
    with stopped_after(Lake, "append", FILE_LEDGER):
        load_new_files(lake, settings.log_folder)
    load_new_files(lake, settings.log_folder)
    assert [lake.read(table).count() for table in (RAW, CLEANSED, FILE_LEDGER)] == [
        5,
        3,
        1,
    ]
