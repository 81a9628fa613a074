"""Skew-aware helpers for joining narrow lookup tables back to wide DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.session import shuffle_partitions
from logweir.sources.scratch import checkpoint

# Larger tables use a shuffle join. The threshold affects the query plan, never the result.
MAX_BROADCAST_BYTES = 8 << 20
_BYTES_PER_HASH_ENTRY = 48


def column(name: str) -> Column:
    """Return the column with this exact name, quoting it so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def document_key(*extra_columns: str) -> Column:
    """Build a composite key from the id and a hash of the text and `extra_columns`.

    The hash distinguishes documents with null or duplicate ids. Keys sort by id, nulls last, and are null-safe in joins.
    """
    hash_inputs = [
        expr
        for name in ("text", *extra_columns)
        for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(*hash_inputs).alias("content"),
    )


def _fits_broadcast(table: DataFrame) -> bool:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_HASH_ENTRY
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Estimate the size of a materialized table and add a broadcast hint if it is within the threshold."""
    return F.broadcast(table) if _fits_broadcast(table) else table


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join `df` with a lookup table that has few rows per `key`. The table is evaluated once and broadcast if small.

    If the join key may be skewed, set `spread_by` to a column that varies among rows with the same key. A shuffle join
    then salts the key with it and replicates the lookup rows for each salt value. This scans `df` twice.
    """
    table = checkpoint(table)
    if _fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)
    return (
        df.join(table, key, how)
        if spread_by is None
        else salted_join(df, table, key, spread_by, how)
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run the salted shuffle join of `join_lookup`. Use it directly when the table is known to grow with the corpus."""
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(spread_by), F.lit(shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = salted.select(key, salt_col).distinct().join(table, key)
    return salted.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def with_lookup_entry(
    df: DataFrame, key: Column, table: DataFrame, spread_by: Column | str | None = None
) -> tuple[DataFrame, Column]:
    """Look up each row's `key` in the first column of `table`, whose values must be unique.

    Returns `df` with one temporary column added, and that column: a struct of the table's other columns, or null if
    there is no match.
    """
    key_col = unique_column_name(df, "link")
    entry_col = unique_column_name(df, "entry")
    lookup = table.select(
        F.col(table.columns[0]).alias(key_col),
        F.struct(*table.columns[1:]).alias(entry_col),
    )
    return join_lookup(
        df.withColumn(key_col, key), lookup, key_col, "left", spread_by
    ).drop(key_col), F.col(entry_col)


def anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the single-column DataFrame `excluded_keys`."""
    key_col = unique_column_name(df, "link")
    return join_lookup(
        df.withColumn(key_col, key),
        excluded_keys.toDF(key_col).distinct(),
        key_col,
        "anti",
    ).drop(key_col)
