"""The data lake: Parquet tables in a catalog database, with CSV and warehouse copies."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.literals import is_in
from logweir.functions.times import HOUR, floor_to, parse_hour_label
from logweir.operators.joins import (
    MAX_BROADCAST_HASHES,
    prefilter_for_join,
    exclude_matching_keys,
)
from logweir.operators.timeline import with_layer_time, with_log_time
from logweir.session import run_concurrently
from logweir.sources.files import (
    GZIP_CSV_MIN_BYTES,
    PARQUET_OPTIONS,
    read_csv,
    write_csv,
    write_single_csv,
)
from logweir.sources.filesystem import StoragePath
from logweir.sources.warehouse import Warehouse
from logweir.tables import (
    AGGREGATES,
    ROW_ID_TABLES,
    PER_DEVICE,
    RAW,
    Table,
    conform_to_schema,
    from_stored_names,
    stored_ddl,
    to_stored_names,
)


def cluster_by_partition(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance by partition column to write a few large files per partition. Spark splits skewed partitions."""
    return df.hint("rebalance", *table.partition)


class Lake:
    """Manages tables under ``<root>/tables`` and their CSV copies under ``<root>/csv``.

    The tables are external and are registered from their directories if missing from the session's catalog.
    `table_names` and `csv_folders` override the catalog name and CSV directory of individual tables.
    `slot_hours` applies only to a new lake; see `in_slots`. For `gzip_csv_from_bytes`, see `gzips_csv`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        warehouse: Warehouse | None = None,
        single_csv_file: bool = False,
        table_names: Mapping[str, str] | None = None,
        csv_folders: Mapping[str, str] | None = None,
        slot_hours: int = 1,
        gzip_csv_from_bytes: float = GZIP_CSV_MIN_BYTES,
    ):
        if slot_hours < 1 or 24 % slot_hours:
            raise ValueError("slot_hours must divide a day")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.warehouse = warehouse
        self.single_csv_file = single_csv_file
        self.gzip_csv_from_bytes = gzip_csv_from_bytes
        self._table_names = dict(table_names or {})
        self._csv_folders = dict(csv_folders or {})
        self._slot_hours = slot_hours
        self._tables_folder = StoragePath(spark, f"{self.root}/tables").absolute()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_literal(self._tables_folder)}"
        )

    def name_of(self, table: Table) -> str:
        return f"`{self.database}`.`{self._table_names.get(table.name, table.name)}`"

    def location_of(self, table: Table) -> str:
        return f"{self._tables_folder}/{table.folder or table.name}"

    def csv_folder(self, table: Table) -> str:
        return self._csv_folders.get(table.name, f"{self.root}/csv/{table.name}")

    def note(self, name: str) -> StoragePath:
        """Return the path of a small metadata file that caches a value which would otherwise require a scan."""
        return StoragePath(self.spark, f"{self.root}/notes/{name}.json")

    def holds(self, table: Table) -> bool:
        return StoragePath(self.spark, self.location_of(table)).exists()

    def has_copies(self, table: Table) -> bool:
        return (
            bool(self.warehouse)
            or StoragePath(self.spark, self.csv_folder(table)).exists()
        )

    def gzips_csv(self, table: Table) -> bool:
        """Return whether the table has ever reached `gzip_csv_from_bytes`. Once it has, its size is not rechecked."""
        metadata_path = self.note(f"{table.name}_reached_bytes")
        if metadata_path.read_json(0) >= self.gzip_csv_from_bytes:
            return True
        size_bytes = (
            StoragePath(self.spark, self.location_of(table)).size()
            if self.holds(table)
            else 0
        )
        if size_bytes >= self.gzip_csv_from_bytes:
            metadata_path.write_json(size_bytes)
        return size_bytes >= self.gzip_csv_from_bytes

    @cached_property
    def slot_seconds(self) -> int:
        metadata_path = self.note("slot_hours")
        if metadata_path.read_json() is None:
            metadata_path.write_json(self._slot_hours)
        return metadata_path.read_json() * HOUR

    def in_slots(self, df: DataFrame, seconds: Column) -> DataFrame:
        """Add ``slot``, the time bucket containing `seconds`. A batch reads and rewrites only the affected slots.

        A slot spans one hour, unless the lake was created with longer slots to avoid small files.
        """
        return df.withColumn("slot", floor_to(seconds, self.slot_seconds))

    def placed(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the table's partition column if missing. Layers and per-device counts derive it from event time."""
        if not table.partition or table.partition_column in df.columns:
            return df
        if table == PER_DEVICE:
            return self.in_slots(df, parse_hour_label(F.col("day_hour")))
        return with_log_time(df) if table == RAW else with_layer_time(df)

    def next_row_id(self) -> int:
        """Return the start of the unused id range. The tables are scanned only if no value is recorded."""
        if (recorded_id := self.note("next_row_id").read_json()) is not None:
            return recorded_id
        max_id = (
            self.row_ids().agg(F.max("row_id")).first()[0]
            if any(map(self.holds, ROW_ID_TABLES))
            else None
        )
        return 0 if max_id is None else max(max_id + 1, 0)

    def note_next_row_id(self, next_id: int | None) -> None:
        """Record the next available row id. Writers that supply their own ids pass None to invalidate it."""
        self.note("next_row_id").write_json(next_id)

    def row_ids(self) -> DataFrame:
        existing_tables = filter(self.holds, ROW_ID_TABLES)
        return reduce(
            DataFrame.union,
            (self.read(table).select("row_id") for table in existing_tables),
        )

    def mount(self, table: Table, location: str) -> None:
        """Register external Parquet data under the table's name without copying it."""
        uri = StoragePath(self.spark, location).absolute()
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} USING parquet LOCATION {_sql_literal(uri)}"
        )

    def read(
        self, table: Table, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given partitions. A table that was never written reads as empty."""
        self._register(table)
        df = from_stored_names(self.spark.table(self.name_of(table)))
        return (
            df
            if partitions is None
            else df.filter(is_in(table.partition_column, partitions))
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table."""
        if table in ROW_ID_TABLES:
            self.note_next_row_id(None)
        writer = (
            to_stored_names(conform_to_schema(self.placed(table, df), table))
            .write.format("parquet")
            .mode("overwrite")
        )
        writer.options(
            path=self.location_of(table),
            partitionOverwriteMode="static",
            **PARQUET_OPTIONS,
        )
        writer.saveAsTable(self.name_of(table), partitionBy=table.partition_column)

    def overwrite_both(self, accepted: Table, rejected: Table, df: DataFrame) -> None:
        """Overwrite two tables sharing a directory in one pass. `df` needs the columns of both plus ``rejected``."""
        if accepted in ROW_ID_TABLES:
            self.note_next_row_id(None)
        writer = to_stored_names(
            df.select("rejected", *accepted.all_columns | rejected.all_columns)
        ).write
        writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "rejected", *accepted.partition
        )
        writer.options(**PARQUET_OPTIONS).parquet(
            f"{self._tables_folder}/{accepted.folder.partition('/')[0]}"
        )
        for table in (accepted, rejected):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
            self._register(table)

    def publish(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table and its CSV and warehouse copies. `df` is evaluated only once."""
        self.overwrite(table, df)
        self.replace_copies(table)

    def replace_copies(self, table: Table) -> None:
        """Rebuild the CSV and warehouse copies from the stored table, so that all three have the same ids."""
        stored_df = self.read(table)
        single_file = self.single_csv_file and table in AGGREGATES
        csv_writer = (
            write_single_csv
            if single_file
            else partial(write_csv, gzip=self.gzips_csv(table))
        )
        export_tasks = [partial(csv_writer, stored_df, table, self.csv_folder(table))]
        if self.warehouse:
            export_tasks.append(partial(self.warehouse.publish, table, stored_df))
        run_concurrently(self.spark, *export_tasks)

    def add_to_copies(self, table: Table, df: DataFrame, resumed: bool) -> None:
        """Append materialized rows with new ids to both copies. If `resumed`, skip rows already written."""
        folder, unwritten_df = self.csv_folder(table), df
        if resumed and StoragePath(self.spark, folder).exists():
            min_id, max_id = df.agg(F.min("row_id"), F.max("row_id")).first()
            written_df = read_csv(self.spark, table, folder).filter(
                F.col("row_id").between(min_id, max_id)
            )
            unwritten_df = df.join(written_df, "row_id", "anti")
        export_tasks = [
            partial(
                write_csv,
                unwritten_df,
                table,
                folder,
                mode="append",
                gzip=self.gzips_csv(table),
            )
        ]
        if self.warehouse:
            export_tasks.append(partial(self.warehouse.add_rows, table, df, resumed))
        run_concurrently(self.spark, *export_tasks)

    def append(self, table: Table, df: DataFrame) -> None:
        self._check_layout(table)
        to_stored_names(conform_to_schema(df, table)).write.insertInto(
            self.name_of(table)
        )
        self.spark.catalog.refreshTable(self.name_of(table))

    def missing_from(
        self, table: Table, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key is not in the table, keeping duplicates. The comparison is null-safe."""
        existing_keys = self.possible_matches(
            table, df, key, count_rows_by_partition(df, table)
        )
        # Spark can only split skewed keys on the left side of an anti join, so deduplicate the right side first.
        return exclude_matching_keys(df, existing_keys.distinct(), key)

    def append_missing(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        """Append one row for each key that is not yet in the table. Keys must be non-null.

        This is idempotent, even after a partial write.
        """
        if row_counts := count_rows_by_partition(df, table):
            self.append(
                table,
                cluster_by_partition(
                    self.unseen(table, conform_to_schema(df, table), key, row_counts),
                    table,
                ),
            )

    def unseen(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        row_counts: Mapping[object, int],
    ) -> DataFrame:
        """Deduplicate by `key` and drop rows whose key is already in the table. Keys must be non-null."""
        return df.dropDuplicates(list(key)).join(
            self.possible_matches(table, df, key, row_counts), list(key), "anti"
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[object]
    ) -> None:
        """Overwrite only the partitions present in `df`. The caller must list them in `partitions`."""
        self._check_layout(table)
        if not partitions:
            return
        writer = (
            to_stored_names(conform_to_schema(df, table))
            .write.options(**PARQUET_OPTIONS)
            .partitionBy(*table.partition)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.location_of(table)
        )
        specs = " ".join(
            f"PARTITION ({table.partition_column} = {_sql_literal(value)})"
            for value in partitions
        )
        self.spark.sql(f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name_of(table))

    def empty_partitions(self, table: Table, partitions: Iterable[object]) -> None:
        """Truncate the given partitions, which the dynamic overwrite in `replace_partitions` cannot do."""
        empty_query = f"SELECT {', '.join('NULL' for _ in table.columns | table.bookkeeping)} WHERE false"
        for value in partitions:
            spec = f"{table.partition_column} = {_sql_literal(value)}"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name_of(table)} PARTITION ({spec}) {empty_query}"
            )

    def possible_matches(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        row_counts: Mapping[object, int],
    ) -> DataFrame:
        """Return the existing keys that may match `df`, given its `row_counts` from `count_rows_by_partition`.

        Only those partitions are read, so equal keys must share a partition. Those with the fewest incoming rows are
        prefiltered before any shuffle, so that a few late rows in a large batch never shuffle a whole old partition.
        """
        if not table.partition:
            return prefilter_for_join(
                self.read(table).select(*key), df, key, sum(row_counts.values())
            )
        by_size = sorted(row_counts, key=row_counts.get)
        cutoff = sum(
            total <= MAX_BROADCAST_HASHES
            for total in accumulate(map(row_counts.get, by_size))
        )
        sparse_df, dense_df = (
            self.read(table, values).select(*key)
            for values in (by_size[:cutoff], by_size[cutoff:])
        )
        probe_df = df.filter(is_in(table.partition_column, by_size[:cutoff]))
        return dense_df.union(
            prefilter_for_join(
                sparse_df, probe_df, key, sum(map(row_counts.get, by_size[:cutoff]))
            )
        )

    def _register(self, table: Table) -> None:
        name = self.name_of(table)
        location = self.location_of(table)
        if self.spark.catalog.tableExists(name):
            return
        folder = StoragePath(self.spark, location)
        has_data = folder.exists()
        folder.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({table.partition_column})" if table.partition else ""
        )
        columns = stored_ddl(table.all_columns)
        options = ", ".join(
            f"{_sql_literal(key)} = {_sql_literal(value)}"
            for key, value in PARQUET_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS ({options}) {partition_clause} "
            f"LOCATION {_sql_literal(location)}"
        )
        if has_data and table.partition:
            self.spark.catalog.recoverPartitions(name)

    def _check_layout(self, table: Table) -> None:
        actual_columns = self.read(table).columns
        if actual_columns != list(table.all_columns):
            raise ValueError(
                f"{self.name_of(table)} has the columns {actual_columns}, not {list(table.all_columns)}"
            )


def count_rows_by_partition(df: DataFrame, table: Table) -> dict[object, int]:
    """Count the rows of `df` per table partition. For an unpartitioned table, the only key is None."""
    return dict(df.groupBy(table.partition_column or F.lit(None)).count().collect())


def _sql_literal(value: object) -> str:
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
