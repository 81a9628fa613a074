"""Warehouse backends that store copies of the lake's tables."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import run_concurrently
from logweir.sources.files import PARQUET_OPTIONS
from logweir.sources.filesystem import StoragePath
from logweir.sources.scratch import checkpoint
from logweir.tables import Table, from_stored_names, stored_ddl, to_stored_names


class WarehouseMismatchError(RuntimeError):
    """Raised when the warehouse row count does not match the source row count."""


class Warehouse(ABC):
    """Base class for warehouses. `table_names` maps lake table names to warehouse names where they differ."""

    def __init__(self, table_names: Mapping[str, str] | None = None):
        self._table_names = dict(table_names or {})

    def name_of(self, table: Table) -> str:
        return self._table_names.get(table.name, table.name)

    @abstractmethod
    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the warehouse copy of the table."""

    @abstractmethod
    def write(self, table: Table, df: DataFrame, mode: str) -> None:
        """Write with save mode ``overwrite`` or ``append``, creating the table if it does not exist."""

    @abstractmethod
    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[str]
    ) -> None:
        """Replace rows whose time column starts with any given day or hour label. `df` must have rows for each."""

    def publish(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with materialized rows, and raise if the row counts do not match."""
        spark = df.sparkSession
        _, expected = run_concurrently(
            spark, lambda: self.write(table, df, "overwrite"), df.count
        )
        actual = self.count(spark, table)
        if actual != expected:
            raise WarehouseMismatchError(
                f"{self.name_of(table)} holds {actual} rows, but the lake has {expected}"
            )

    def add_rows(self, table: Table, df: DataFrame, resumed: bool) -> None:
        """Append materialized rows with new ids. If `resumed`, skip rows already written."""
        if resumed:
            self.write(table, df.limit(0), "append")
            min_id, max_id = df.agg(F.min("row_id"), F.max("row_id")).first()
            written_df = self.read(df.sparkSession, table).filter(
                F.col("row_id").between(min_id, max_id)
            )
            df = df.join(written_df, "row_id", "anti")
        self.write(table, df, "append")

    def count(self, spark: SparkSession, table: Table) -> int:
        return self.read(spark, table).count()


class FolderWarehouse(Warehouse):
    """A file-based substitute for a warehouse, with one Parquet directory per table.

    Hourly counts change with every micro-batch, so they keep the lake's partitioning. Other tables are unpartitioned.
    """

    def __init__(self, folder: str, table_names: Mapping[str, str] | None = None):
        super().__init__(table_names)
        self.folder = folder

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        stored_df = spark.read.schema(stored_ddl(table.columns)).parquet(
            self._location_of(table)
        )
        return from_stored_names(stored_df).select(*table.columns)

    def write(self, table: Table, df: DataFrame, mode: str) -> None:
        self._save(table, df, mode, partitionOverwriteMode="static")

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[str]
    ) -> None:
        if self._folder_columns(table):
            self._save(table, df, "overwrite", partitionOverwriteMode="dynamic")
            return
        StoragePath(df.sparkSession, self._location_of(table)).make_folder()
        unchanged_df = self.read(df.sparkSession, table).filter(
            f"({period_predicate(_time_column(table), periods)}) IS NOT TRUE"
        )
        self.write(
            table,
            checkpoint(
                unchanged_df.unionByName(df.select(*table.columns)).hint("rebalance")
            ),
            "overwrite",
        )

    def _save(self, table: Table, df: DataFrame, mode: str, **options: str) -> None:
        partition_columns = self._folder_columns(table)
        writer = (
            to_stored_names(df.select(*table.columns, *partition_columns))
            .write.mode(mode)
            .options(**options)
        )
        writer.options(**PARQUET_OPTIONS).parquet(
            self._location_of(table), partitionBy=partition_columns or None
        )

    def _folder_columns(self, table: Table) -> list[str]:
        return list(table.partition) if "day_hour" in table.columns else []

    def _location_of(self, table: Table) -> str:
        return f"{self.folder}/{self.name_of(table)}"


class ConnectorWarehouse(Warehouse):
    """A warehouse accessed through a Spark data source that supports the ``dbtable`` and ``preactions`` options."""

    def __init__(
        self,
        source: str,
        options: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
    ):
        super().__init__(table_names)
        self._source = source
        self._options = dict(options)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return self._load(spark, table)

    def write(self, table: Table, df: DataFrame, mode: str) -> None:
        self._save(table, df, mode)

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[str]
    ) -> None:
        self._save(table, df.limit(0), "append")
        delete_sql = f"DELETE FROM {self.name_of(table)} WHERE {period_predicate(_time_column(table), periods)}"
        self._save(table, df, "append", preactions=delete_sql)

    def _load(self, spark: SparkSession, table: Table, **options: object) -> DataFrame:
        """Load the table and restore its schema, since warehouses case-fold column names and widen numeric types."""
        reader = spark.read.format(self._source).options(**(options | self._options))
        df = reader.load(dbtable=self.name_of(table)).toDF(*table.columns)
        return df.select(
            *(F.col(name).cast(data_type) for name, data_type in table.columns.items())
        )

    def _save(self, table: Table, df: DataFrame, mode: str, **options: str) -> None:
        writer = (
            to_stored_names(df.select(*table.columns))
            .write.format(self._source)
            .mode(mode)
        )
        writer.options(**(self._options | options)).save(dbtable=self.name_of(table))


class JdbcWarehouse(ConnectorWarehouse):
    """A database with standard SQL quoting, accessed over JDBC.

    Each Spark task commits independently, so a task retry can duplicate rows. New rows are therefore written to a
    staging table, validated by row count, and then inserted into the target table in a single transaction.
    """

    def __init__(
        self, options: Mapping[str, str], table_names: Mapping[str, str] | None = None
    ):
        super().__init__("jdbc", options, table_names)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        min_id, max_id = self._ask(
            spark, table, 'MIN("row_id") AS lowest, MAX("row_id") AS highest'
        )
        if min_id is None:
            return self._load(spark, table)
        num_partitions = spark.sparkContext.defaultParallelism
        return self._load(
            spark,
            table,
            partitionColumn="row_id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=num_partitions,
        )

    def count(self, spark: SparkSession, table: Table) -> int:
        return int(self._ask(spark, table, "COUNT(*) AS total")[0])

    def add_rows(self, table: Table, df: DataFrame, resumed: bool) -> None:
        staged_ids_predicate = (
            f'"row_id" IN (SELECT "row_id" FROM {self._side_table(table).name})'
        )
        self._move_in(table, df, replacing=staged_ids_predicate if resumed else None)

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[str]
    ) -> None:
        self._move_in(
            table, df, replacing=period_predicate(f'"{_time_column(table)}"', periods)
        )

    def _side_table(self, table: Table) -> Table:
        return replace(table, name=f"{self.name_of(table)}_incoming")

    def _move_in(self, table: Table, df: DataFrame, replacing: str | None) -> None:
        target_name = self.name_of(table)
        staging_table = self._side_table(table)
        self.write(table, df.limit(0), "append")
        self.publish(staging_table, df)
        deletes = [f"DELETE FROM {target_name} WHERE {replacing}"] if replacing else []
        self._transact(
            df.sparkSession,
            [*deletes, f"INSERT INTO {target_name} SELECT * FROM {staging_table.name}"],
        )

    def _ask(self, spark: SparkSession, table: Table, aggregates: str) -> tuple:
        reader = spark.read.format("jdbc").options(**self._options)
        return reader.load(
            query=f"SELECT {aggregates} FROM {self.name_of(table)}"
        ).first()

    def _transact(self, spark: SparkSession, statements: list[str]) -> None:
        properties = getattr(spark._jvm, "java.util.Properties")()
        for key, value in self._options.items():
            properties.setProperty(key, str(value))
        connection = getattr(spark._jvm, "java.sql.DriverManager").getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _time_column(table: Table) -> str:
    """Return the name of the string column that starts with the row's date in MM/dd/yyyy format."""
    return "day_hour" if "day_hour" in table.columns else "datetime"


def day_label(day: date) -> str:
    return f"{day:%m/%d}/{day.year:04d}"


def period_labels(hours: Iterable[int]) -> set[str]:
    """Return labels for the hours starting at the given epoch seconds. A complete day collapses to its day label."""
    starts = {datetime(1970, 1, 1) + timedelta(seconds=hour) for hour in hours}
    hours_per_day = Counter(map(day_label, starts))
    return {
        day_label(start)
        + ("" if hours_per_day[day_label(start)] == 24 else f" {start:%H}")
        for start in starts
    }


def period_predicate(column: str, periods: Collection[str]) -> str:
    """Build a SQL predicate, portable across Spark and warehouses, that `column` starts with any period label."""
    return (
        " OR ".join(f"{column} LIKE '{period}%'" for period in sorted(periods))
        or "1 = 0"
    )
