"""Reconciliation of CSV and warehouse copies against their source tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.sources.files import read_csv
from logweir.sources.lake import Lake
from logweir.tables import MAIN_TABLES, Table

_SOURCE_TABLE_LABEL = "table"


def audit_copies(lake: Lake, tables: Iterable[Table] = MAIN_TABLES) -> DataFrame:
    """Return ``row_count`` and ``matches_table`` for each table copy written by a full load.

    Compares checksums (sums of row hashes) instead of joining rows. Each checksum takes one scan, shuffles no
    data rows, is order-independent, and detects missing, duplicated or modified rows.
    """
    checksums = [
        _compute_checksum(df, table, copy_name)
        for table in tables
        for copy_name, df in _read_copies(lake, table).items()
    ]
    signature = F.struct("row_count", "checksum")
    source_signature = F.max(
        F.when(F.col("copy") == _SOURCE_TABLE_LABEL, signature)
    ).over(Window.partitionBy("table_name"))
    return (
        reduce(DataFrame.unionByName, checksums)
        .select(
            "table_name",
            "copy",
            "row_count",
            (signature == source_signature).alias("matches_table"),
        )
        .filter(F.col("copy") != _SOURCE_TABLE_LABEL)
    )


def _read_copies(lake: Lake, table: Table) -> dict[str, DataFrame]:
    copies = {
        _SOURCE_TABLE_LABEL: lake.read(table),
        "csv": read_csv(lake.spark, table, lake.csv_folder(table)),
    }
    if lake.warehouse:
        copies["warehouse"] = lake.warehouse.read(lake.spark, table)
    return copies


def _compute_checksum(df: DataFrame, table: Table, copy_name: str) -> DataFrame:
    # Treat nulls as empty strings: CSV cannot distinguish them, and xxhash64 silently skips nulls.
    row_hash = F.xxhash64(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in table.columns)
    )
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(copy_name).alias("copy"),
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    )
