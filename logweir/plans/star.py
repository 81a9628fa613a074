"""Load curated requests into a warehouse star schema with client, request and agent dimensions.

Surrogate keys are hashes of the dimension values, so fact rows derive them without a shuffle, regardless of client or
agent skew. Rare hash collisions are assigned a different key, and only those entries are joined to the facts.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.sizes import kb_bytes
from logweir.functions.times import to_timestamp_ntz
from logweir.operators.joins import exclude_matching_keys
from logweir.operators.timeline import with_layer_time
from logweir.session import run_concurrently
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake
from logweir.sources.scratch import checkpoint, materialize
from logweir.tables import DIMENSIONS, REQUEST_FACTS, Table


def load_star(lake: Lake, curated: DataFrame, name: str) -> bool:
    """Insert new dimension values and append the rows to the fact table, once per load `name`.

    Null and the empty string are distinct dimension values, and existing keys never change. The lake keeps a copy of
    the dimensions, so nothing is read from the warehouse. Returns False if `name` was already loaded.
    """
    if not lake.warehouse:
        raise ValueError("the star schema needs a warehouse")

    def load_dimensions_and_facts(change: Change) -> None:
        run_concurrently(
            lake.spark,
            *(
                partial(_extend_dimension, change, table, curated)
                for table in DIMENSIONS.values()
            ),
        )
        facts_df = with_layer_time(curated)
        for key, table in DIMENSIONS.items():
            facts_df = _with_surrogate_key(
                facts_df, key, lake.read(table), _dimension_value_column(table)
            )
        measures = {
            "logged_at": to_timestamp_ntz(F.col("second")),
            "size_bytes": kb_bytes(F.col("size")),
        }
        lake.warehouse.add_rows(
            REQUEST_FACTS, facts_df.withColumns(measures), change.resumed
        )

    return Journal(lake, "star").apply(f"load-{name}", load_dimensions_and_facts)


def read_star_schema(lake: Lake) -> DataFrame:
    """Read the warehouse fact table joined to its dimension values."""
    facts_df = lake.warehouse.read(lake.spark, REQUEST_FACTS)
    keys = ["row_id", *DIMENSIONS]
    measures = facts_df.drop(*keys).columns
    for key, table in DIMENSIONS.items():
        facts_df = facts_df.join(
            lake.warehouse.read(lake.spark, table).withColumnRenamed("row_id", key), key
        )
    return facts_df.select(
        *keys, *map(_dimension_value_column, DIMENSIONS.values()), *measures
    )


def drawn_id(text: str, attempt: int = 0) -> Column:
    return F.xxhash64(F.lit(attempt), F.isnull(text), text)


def _dimension_value_column(dimension: Table) -> str:
    return list(dimension.columns)[-1]


def _extend_dimension(change: Change, dimension: Table, curated: DataFrame) -> None:
    value_col = _dimension_value_column(dimension)

    def build_new_entries() -> DataFrame:
        stored_df = change.lake.read(dimension)
        new_df = stored_df.limit(0)
        pending_df = checkpoint(
            exclude_matching_keys(
                curated.select(value_col).distinct(), stored_df, [value_col]
            )
        )
        for attempt in count():
            if pending_df.isEmpty():
                return new_df
            candidates_df = pending_df.groupBy(
                drawn_id(value_col, attempt).alias("row_id")
            ).agg(F.min(value_col).alias(value_col))
            assigned_df = checkpoint(
                candidates_df.join(stored_df.union(new_df), "row_id", "anti")
            )
            new_df = new_df.union(assigned_df)
            pending_df = exclude_matching_keys(pending_df, assigned_df, [value_col])

    staged_df = change.stage(dimension.name, build_new_entries)
    change.append(dimension, staged_df, ["row_id"])
    change.lake.warehouse.add_rows(dimension, staged_df, change.resumed)


def _with_surrogate_key(
    facts_df: DataFrame, key: str, dimension_df: DataFrame, text: str
) -> DataFrame:
    collisions_df = dimension_df.filter(F.col("row_id") != drawn_id(text)).toDF(
        key, "exception"
    )
    if collisions_df.isEmpty():
        return facts_df.withColumn(key, drawn_id(text))
    joined_df = facts_df.join(
        materialize(collisions_df), F.col(text).eqNullSafe(F.col("exception")), "left"
    )
    return joined_df.withColumn(key, F.coalesce(key, drawn_id(text))).drop("exception")
