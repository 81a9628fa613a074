"""A fake Spark warehouse connector that supports ``dbtable`` and ``preactions`` and reads integers as decimals."""

import sqlite3
from contextlib import closing
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from logweir.tables import CURATED


def register_connector(spark: SparkSession) -> str:
    """Register a connector that stores curated rows in SQLite (the ``file`` option), and return its format name.

    The classes are local so that Spark pickles them by value; workers cannot import the test modules.
    """
    column_types = {
        name.upper(): "string" if data_type == "string" else "decimal(38,0)"
        for name, data_type in CURATED.columns.items()
    }

    class RowsCommitMessage(WriterCommitMessage):
        def __init__(self, rows):
            self.rows = [tuple(row) for row in rows]

    class SQLiteReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, overwrite=False):
            self.file = options["file"]
            self.table = options["dbtable"]
            self.preactions = (
                f"DELETE FROM {self.table}"
                if overwrite
                else options.get("preactions", "")
            )

        def read(self, partition):
            with closing(sqlite3.connect(self.file)) as connection:
                for row in connection.execute(f"SELECT * FROM {self.table}"):
                    yield tuple(
                        Decimal(value) if isinstance(value, int) else value
                        for value in row
                    )

        def write(self, iterator):
            return RowsCommitMessage(iterator)

        def commit(self, messages):
            with closing(sqlite3.connect(self.file)) as connection, connection:
                connection.execute(
                    f"CREATE TABLE IF NOT EXISTS {self.table} ({', '.join(column_types)})"
                )
                connection.execute(self.preactions)
                insert_sql = f"INSERT INTO {self.table} VALUES ({', '.join('?' * len(column_types))})"
                connection.executemany(
                    insert_sql, [row for message in messages for row in message.rows]
                )

    class MadeUpWarehouse(DataSource):
        def schema(self):
            return ", ".join(
                f"{name} {data_type}" for name, data_type in column_types.items()
            )

        def reader(self, schema):
            return SQLiteReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return SQLiteReaderWriter(self.options, overwrite)

    spark.dataSource.register(MadeUpWarehouse)
    return MadeUpWarehouse.name()
