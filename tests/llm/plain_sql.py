"""Run DuckDB queries against a snapshot's corpus tables."""

import duckdb
import pyarrow as pa

from logweir.sources.snapshot import table_location


def run_corpus_sql(statement: str, snapshot: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(table_location(snapshot, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()
