"""Projection helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPUTED = "_computed"


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    With ``withColumns``, the optimizer inlines an expression into every filter that uses it, so a line would be
    parsed several times. A single-row generator prevents this, because predicates on its output cannot be pushed
    down. Predicates on other columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return (
        df.select("*", values.alias(_COMPUTED))
        .select("*", F.inline(F.array(_COMPUTED)))
        .drop(_COMPUTED)
    )
