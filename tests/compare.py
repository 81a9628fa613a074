"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.sources.files import read_csv
from logweir.sources.lake import Lake
from logweir.sources.snapshot import SNAPSHOT_COLUMNS, table_location
from logweir.tables import Table


def run_sql(statement: str, snapshot: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SNAPSHOT_COLUMNS:
            connection.read_parquet(table_location(snapshot, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, converting timezone-aware timestamps to naive UTC."""
    return Counter(_to_tuples(_strip_timezones(df.toArrow())))


def content(lake: Lake, table: Table) -> Counter:
    """Return a table's rows as a multiset without ``row_id``, asserting that any ids are unique and non-null."""
    arrow_table = lake.read(table).select(*table.columns).toArrow()
    if "row_id" in table.columns:
        ids = arrow_table["row_id"].to_pylist()
        assert None not in ids and len(set(ids)) == len(ids)
        arrow_table = arrow_table.drop_columns("row_id")
    return Counter(_to_tuples(_strip_timezones(arrow_table)))


def assert_warehouse_matches_lake(lake: Lake, *tables: Table) -> None:
    for table in tables:
        assert to_multiset(lake.warehouse.read(lake.spark, table)) == to_multiset(
            lake.read(table).select(*table.columns)
        ), table.name


def assert_csv_matches_lake(lake: Lake, *tables: Table) -> None:
    for table in tables:
        csv_df = read_csv(lake.spark, table, lake.csv_folder(table))
        assert to_multiset(csv_df) == to_multiset(
            lake.read(table).select(*table.columns)
        ), table.name


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = _strip_timezones(actual), _strip_timezones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    extra = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing = sorted((expected_rows - actual_rows).elements(), key=repr)
    assert len(extra) == len(missing) and all(
        map(_is_close, extra, missing)
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def _is_close(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other)
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
