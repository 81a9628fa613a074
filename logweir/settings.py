"""Settings: where the logs, the lake, the warehouse and the topic are. See ``settings.example.toml``."""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import SparkSession

from logweir.functions.draws import DEFAULT_SEED
from logweir.sources.files import GZIP_CSV_MIN_BYTES, TARGET_FILE_BYTES
from logweir.sources.filesystem import StoragePath
from logweir.sources.lake import Lake
from logweir.sources.scratch import scratch_folder
from logweir.sources.topic import FolderTopic, KafkaTopic, Topic
from logweir.sources.warehouse import (
    ConnectorWarehouse,
    FolderWarehouse,
    JdbcWarehouse,
    Warehouse,
)

# Below this snapshot size, hourly files would be a few megabytes at most, so the trial lake uses daily slots.
HOURLY_SLOTS_MIN_BYTES = 10 << 30


class SettingsError(ValueError):
    """A setting is missing, unknown or out of range."""


@dataclass(frozen=True)
class MockTrafficSettings:
    """Settings for generating mock traffic from a sample log. `target_lines` defaults to twice its usable lines."""

    sample_folder: str
    target_lines: int | None = None
    duplicate_percentage: int = 10
    seed: int = DEFAULT_SEED
    gzip: bool = True


@dataclass(frozen=True)
class RetentionSettings:
    """Archive location and retention policy: expire either the days before `cutoff` or all but the last `keep_days`."""

    archive_root: str
    cutoff: date | None = None
    keep_days: int | None = None

    def first_kept_day(self) -> date:
        if (self.cutoff is None) == (self.keep_days is None):
            raise SettingsError("retention needs either cutoff or keep_days")
        return self.cutoff or date.today() - timedelta(days=self.keep_days)


@dataclass(frozen=True)
class Settings:
    lake_root: str
    database: str = "log"
    log_folder: str | None = None
    site_host: str | None = None
    single_csv_file: bool = False
    slot_hours: int = 1
    target_file_bytes: int = TARGET_FILE_BYTES
    table_names: Mapping[str, str] = field(default_factory=dict)
    csv_folders: Mapping[str, str] = field(default_factory=dict)
    warehouse: Warehouse | None = None
    topic: Topic | None = None
    growth: MockTrafficSettings | None = None
    retention: RetentionSettings | None = None
    spark: Mapping[str, Any] = field(default_factory=dict, repr=False)
    gzip_csv_from_bytes: float = GZIP_CSV_MIN_BYTES

    def require(self, name: str) -> Any:
        """Return an optional setting that the current job requires, or raise `SettingsError` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise SettingsError(f"this job needs the setting {name}")
        return value

    def open_lake(self, spark: SparkSession) -> Lake:
        """Open the lake, creating its database if it does not exist."""
        return Lake(
            spark,
            self.lake_root,
            self.database,
            self.warehouse,
            single_csv_file=self.single_csv_file,
            table_names=self.table_names,
            csv_folders=self.csv_folders,
            slot_hours=self.slot_hours,
            gzip_csv_from_bytes=self.gzip_csv_from_bytes,
        )

    def open_archive(self, spark: SparkSession) -> Lake:
        return Lake(
            spark, self.require("retention").archive_root, f"{self.database}_archive"
        )


def scratch_settings(spark: SparkSession, with_warehouse: bool = True) -> Settings:
    """Return trial-run settings: a new, empty lake with a folder-backed warehouse and topic in the shared folder."""
    root = scratch_folder(spark, "lake")
    return Settings(
        lake_root=str(root),
        database=root.name.replace("-", "_"),
        log_folder=f"{root}/logs",
        warehouse=FolderWarehouse(f"{root}/warehouse") if with_warehouse else None,
        topic=FolderTopic(f"{root}/topic"),
    )


def trial_settings(
    spark: SparkSession, snapshot: str, with_warehouse: bool = True
) -> Settings:
    """Return `scratch_settings` with hourly or daily slots based on snapshot size. This does not affect results."""
    is_large = StoragePath(spark, snapshot).size() >= HOURLY_SLOTS_MIN_BYTES
    return replace(
        scratch_settings(spark, with_warehouse), slot_hours=1 if is_large else 24
    )


def load_settings(path: str) -> Settings:
    """Load a TOML file, expanding ``${NAME}`` in values from the environment so that secrets stay out of the file."""
    with open(path, "rb") as file:
        values = _expand_env_vars(tomllib.load(file))
    builders = {
        "warehouse": _build_warehouse,
        "topic": _build_topic,
        "growth": MockTrafficSettings,
        "retention": RetentionSettings,
    }
    try:
        sections = {
            name: build(**values[name])
            for name, build in builders.items()
            if name in values
        }
        return Settings(**(values | sections))
    except TypeError as error:
        raise SettingsError(f"{path}: {error}") from error


def _build_warehouse(
    source: str, table_names: Mapping[str, str] | None = None, **rest: Any
) -> Warehouse:
    if source == "folder":
        return FolderWarehouse(table_names=table_names, **rest)
    if source == "jdbc":
        return JdbcWarehouse(table_names=table_names, **rest)
    return ConnectorWarehouse(source, table_names=table_names, **rest)


def _build_topic(**values: Any) -> Topic:
    return FolderTopic(**values) if "folder" in values else KafkaTopic(**values)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise SettingsError(f"the environment variable {name} is not set")
    return os.environ[name]
