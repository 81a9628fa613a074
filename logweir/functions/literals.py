"""Helpers for literal values in query plans."""

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array from one literal; ``lit(list)`` costs a JVM call and a plan node per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_in(col_name: str, values: Collection[object]) -> Column:
    """Build an IN predicate that never returns null and supports partition pruning. `values` may include None.

    Values are passed as strings because PySpark cannot convert pre-1583 dates, which a faulty clock can produce.
    """
    column = F.col(col_name)
    in_values = column.isin([str(value) for value in values if value is not None])
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )
