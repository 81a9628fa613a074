"""Fault injection for testing recovery of a job that fails between writing a table and its warehouse copy."""

from pyspark.sql import DataFrame

from logweir.sources.warehouse import FolderWarehouse
from logweir.tables import Table


class FailingWarehouse(FolderWarehouse):
    """A warehouse that fails once, on write number `at_write` to the given table."""

    def __init__(self, folder: str, table: Table, at_write: int = 1):
        super().__init__(folder)
        self._table = table
        self._writes_left = at_write
        self.has_failed = False

    def write(self, table: Table, df: DataFrame, mode: str) -> None:
        if table == self._table:
            self._writes_left -= 1
            if self._writes_left == 0:
                self.has_failed = True
                raise ConnectionError("planned warehouse outage")
        super().write(table, df, mode)
