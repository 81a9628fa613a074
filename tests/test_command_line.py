"""Tests for settings files and CLI commands. All log lines, addresses and passwords are synthetic."""

import uuid
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from logweir import cli
from logweir.report_menu import REPORTS, ReportInputs, Report
from logweir.session import run_concurrently
from logweir.settings import Settings, SettingsError, load_settings
from logweir.sources.topic import KafkaTopic
from logweir.tables import (
    CONSUMPTION_SAMPLE,
    CURATED,
    LANDED_MESSAGES,
    PER_DEVICE,
    QUARANTINED_LINES,
    REQUEST_FACTS,
)
from tests.compare import to_multiset, content
from tests.made_up import LOG_FILES, write_log

EXAMPLE_SETTINGS_FILE = str(Path(__file__).parents[1] / "settings.example.toml")


@pytest.fixture
def settings_file(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        lake_root = "{tmp_path}/lake"
        database = "log_{uuid.uuid4().hex}"
        log_folder = "{tmp_path}/logs"
        table_names = {{ raw_log_details = "raw_requests" }}
        csv_folders = {{ cleansed_log_details = "{tmp_path}/cleansed" }}
        warehouse = {{ source = "folder", folder = "{tmp_path}/warehouse" }}
        retention = {{ archive_root = "{tmp_path}/archive", cutoff = 2024-01-01 }}
        topic = {{ folder = "{tmp_path}/topic" }}
    """)
    for file_name, lines in LOG_FILES.items():
        write_log(tmp_path / "logs", file_name, lines)
    return str(path)


def run_commands(settings_file: str, *commands: str) -> None:
    for command in commands:
        assert cli.main([settings_file, *command.split()]) == 0, command


def test_example_settings_load_and_repr_hides_secrets(monkeypatch):
    for name in ("URL", "USER", "PASSWORD"):
        monkeypatch.setenv(f"WAREHOUSE_{name}", "made-up")
    settings = load_settings(EXAMPLE_SETTINGS_FILE)
    assert (
        isinstance(settings.topic, KafkaTopic)
        and settings.growth.target_lines == 1_000_000
    )
    assert settings.warehouse.name_of(PER_DEVICE) == "hourly_requests_per_device"
    assert "made-up" not in repr(settings)


@pytest.mark.parametrize(
    "text",
    [
        "",
        'lake_root = "x"\nlake_rot = "y"',
        'lake_root = "${NEVER_SET_ANYWHERE}"',
        'lake_root = "x"\ntopic = { bootstrap_servers = "broker.example:9092", name = "without-partitions" }',
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SettingsError):
        load_settings(str(tmp_path / "settings.toml"))


def test_failed_job_returns_exit_code_1(settings_file, caplog):
    assert cli.main([settings_file, "grow"]) == 1
    assert "needs the setting growth" in caplog.text


def test_batch_commands(spark, settings_file, tmp_path, loaded_lake):
    report_command = f"report hourly_status_classes --first-day 2024-01-02 --output {tmp_path}/report"
    reload_command = "load curated_log_details --from-csv"
    run_commands(
        settings_file,
        "validate",
        "run",
        reload_command,
        "check",
        f"export {tmp_path}/export",
        report_command,
    )
    lake = load_settings(settings_file).open_lake(spark)
    assert content(lake, CURATED) == content(loaded_lake, CURATED)
    assert spark.table(f"{lake.database}.raw_requests").count() == 12 and any(
        (tmp_path / "cleansed").glob("*.csv")
    )
    assert (
        lake.read(QUARANTINED_LINES).count() == 3
        and lake.warehouse.count(spark, CONSUMPTION_SAMPLE) == 6
    )
    assert [
        len(file.read_text().splitlines())
        for file in (tmp_path / "export").glob("*.csv")
    ] == [6]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report").select("day_hour")) == {
        ("01/02/2024 00",): 1
    }

    (tmp_path / "addresses").write_text("10.0.0.1\n")
    merge_command = f"deliver merge again {tmp_path}/cleansed"
    run_commands(
        settings_file,
        merge_command,
        "load-star 2024-01-01 2024-01-02",
        "expire",
        f"erase {tmp_path}/addresses",
    )
    assert (
        lake.warehouse.count(spark, REQUEST_FACTS) == 4
        and lake.read(CURATED).count() == 2
    )
    assert load_settings(settings_file).open_archive(spark).read(CURATED).isEmpty()


def test_streaming_commands(spark, settings_file, loaded_lake):
    run_commands(
        settings_file,
        "publish",
        "stream layers",
        "stream landing",
        "repair",
        "compact curated_log_details",
    )
    lake = load_settings(settings_file).open_lake(spark)
    assert content(lake, PER_DEVICE) == content(loaded_lake, PER_DEVICE)
    assert lake.read(LANDED_MESSAGES).count() == sum(map(len, LOG_FILES.values()))


def test_all_reports_run_on_lake_tables(spark, loaded_lake):
    settings = Settings(
        loaded_lake.root,
        log_folder=f"{loaded_lake.root}/logs",
        site_host="shop.example",
    )

    def run_report(report: Report) -> None:
        report(ReportInputs(settings, loaded_lake)).collect()

    run_concurrently(
        spark, *(partial(run_report, report) for report in REPORTS.values())
    )


def test_date_range_prunes_partitions(loaded_lake, capsys):
    inputs = ReportInputs(
        Settings(loaded_lake.root), loaded_lake, first_day=date(2024, 1, 2)
    )
    REPORTS["top_paths_per_day"](inputs).explain("formatted")
    (partition_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 2024-01-02" in partition_filters
