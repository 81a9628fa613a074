"""Exactly-once changes across multiple Parquet tables, which have no transaction support.

Each change has a name, such as that of a delivery or a micro-batch. It stages everything it derives from the
tables' current state before writing to them. If it is interrupted, a retry reuses the staged data instead of
recomputing it from partially updated tables. Once a change is marked as applied, rerunning it is a no-op.

A lake supports only one writer at a time; the journal does not provide locking.
"""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.operators.joins import exclude_matching_keys
from logweir.operators.row_ids import (
    MAX_ROW_ID,
    with_lowest_unused_ids,
    with_compact_ids,
)
from logweir.sources.files import PARQUET_OPTIONS
from logweir.sources.filesystem import ManagedFolder, StoragePath
from logweir.sources.lake import Lake
from logweir.tables import Table, conform_to_schema

log = logging.getLogger(__name__)

_NOT_DONE = object()

# Staging directories created by this process for each unfinished change. It never deletes those of other processes.
_managed_staging_folders: dict[str, list[ManagedFolder]] = defaultdict(list)


class UnfinishedChangeError(RuntimeError):
    """Raised when another change was interrupted and must be resumed first."""


class Change:
    """An in-progress change. `resumed` indicates that a previous attempt may have left partial writes."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        folder: StoragePath,
        staging: ManagedFolder,
        resumed: bool,
    ):
        self.lake = lake
        self.name = name
        self.resumed = resumed
        self._folder = folder
        self._stage = staging

    def step(self, name: str, action: Callable[[], Any]) -> Any:
        """Run `action` and persist its result as JSON, or reuse the result if a previous attempt completed it."""
        result_path = self._folder / f"{name}.json"
        result = result_path.read_json(_NOT_DONE) if self.resumed else _NOT_DONE
        if result is _NOT_DONE:
            result = action()
            result_path.write_json(result)
        return result

    def stage(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of `build_df` once, so that every attempt reads the same rows."""

        def write_staging_data() -> dict[str, Any]:
            df, location = build_df(), str(self._stage / name)
            df.write.options(**PARQUET_OPTIONS).parquet(location)
            return {"location": location, "schema": df.schema.jsonValue()}

        metadata = self.step(name, write_staging_data)
        return self.lake.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(metadata["location"])

    def stage_with_ids(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like `stage`, but also assign each row a ``row_id`` that is unique across the lake."""
        first_id = self.step(f"{name}_first_id", self.lake.next_row_id)
        staged_df = self.stage(
            name,
            lambda: build_df().withColumn("row_id", F.monotonically_increasing_id()),
        )
        df, id_span = with_compact_ids(staged_df)
        if first_id + id_span > MAX_ROW_ID:
            return self.stage(
                f"{name}_in_gaps",
                lambda: with_lowest_unused_ids(df, self.lake.row_ids()),
            )
        self.lake.note_next_row_id(first_id + id_span)
        return df.withColumn("row_id", F.col("row_id") + first_id)

    def append(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        """Append `df`, which must be identical on every attempt. Existing keys are skipped only when resuming."""
        if self.resumed:
            self.lake.append_missing(table, df, key)
        else:
            self.lake.append(table, df)

    def append_with_copies(self, table: Table, df: DataFrame) -> None:
        """Append rows with new ids to a layer, and then to its CSV and warehouse copies."""
        self.append(table, df, ["row_id"])
        self.lake.add_to_copies(table, df, self.resumed)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Insert `df`, replacing existing rows with the same key, or those matching `delete_keys` if given.

        This rewrites the whole table, so it is intended for tables with one row per hour or window.
        """

        def merge_rows() -> DataFrame:
            unchanged_df = exclude_matching_keys(
                self.lake.read(table), df if delete_keys is None else delete_keys, key
            )
            return unchanged_df.unionByName(conform_to_schema(df, table)).hint(
                "rebalance"
            )

        self.lake.overwrite(table, self.stage(table.name, merge_rows))


class Journal:
    """Tracks a lake's changes of one `kind`. Changes of different kinds must not share tables."""

    def __init__(self, lake: Lake, kind: str = "layers"):
        self._lake = lake
        self._applied = StoragePath(lake.spark, f"{lake.root}/journal/{kind}/applied")
        self._started = StoragePath(lake.spark, f"{lake.root}/journal/{kind}/started")

    def is_applied(self, name: str) -> bool:
        return (self._applied / name).exists()

    def was_started(self, name: str) -> bool:
        return (self._started / name).exists() or self.is_applied(name)

    def unfinished(self) -> str | None:
        """Return the name of the change that was started but not completed, if any."""
        started_names = self._started.names() if self._started.exists() else []
        return next((name for name in started_names if not self.is_applied(name)), None)

    def apply(self, name: str, job: Callable[[Change], object]) -> bool:
        """Run or resume `job` as the named change. Return False if it was already applied."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"a change's name may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        if self.is_applied(name):
            return False
        unfinished = self.unfinished()
        if unfinished not in (None, name):
            raise UnfinishedChangeError(
                f"{unfinished} stopped midway; run it again before {name}"
            )
        folder = self._started / name
        staging = ManagedFolder(
            self._lake.spark,
            str(folder / f"attempt-{uuid.uuid4().hex}" if unfinished else folder),
        )
        _managed_staging_folders[str(folder)].append(staging)
        job(Change(self._lake, name, folder, staging, resumed=bool(unfinished)))
        self.close(name)
        return True

    def apply_anew(self, label: str, job: Callable[[Change], object]) -> None:
        """Run an idempotent job as a new change, first resuming any interrupted run with the same label."""
        unfinished = self.unfinished()
        if unfinished and unfinished.rpartition("-")[0] == label:
            self.apply(unfinished, job)
        self.apply(f"{label}-{uuid.uuid4().hex}", job)

    def close(self, name: str) -> None:
        """Mark the change as applied and delete the staging data that this process created for it."""
        (self._applied / name).write_text("")
        folder = self._started / name
        for staging in _managed_staging_folders.pop(str(folder), []):
            staging.remove()
        if folder.exists():
            log.warning(
                "%s was staged by a run that stopped; it is no longer needed and may be deleted",
                folder,
            )
