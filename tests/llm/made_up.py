"""Synthetic documents for tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = (
    "link entry salt LINK_ doc key size epoch stripe row file place count kept fingerprint origin content address "
    "payload record_id offset lines edits _metadata a.b"
).split()


def prose(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    words = text.split(" ")
    words[position] = word
    return " ".join(words)


LONG_TEXT = prose("long", 60_000)

# Covers nulls in every column; empty, blank and very long texts; a duplicate row; and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n", "en", None),
    (4, LONG_TEXT, "en", "web"),
    (5, prose(5), None, None),
    (5, prose(5), None, None),
    (5, prose("same id"), "en", "web"),
    (None, prose("no id"), "en", "web"),
    (None, None, None, None),
    (-(2**63), "İ ß 日本語 \u00a0\u2028 😀 \x00", "", ""),
]


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id, text and optionally language and source."""
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def check_and_drop_conflicting_columns(
    df: DataFrame, *added_columns: str
) -> list[tuple]:
    """Assert that the conflicting columns are unchanged, then return the sorted rows without them."""
    assert df.columns == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMNS, *added_columns]
    rows = [row.asDict() for row in df.collect()]
    assert all(row.pop(name) == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return sorted_tuples(tuple(row.values()) for row in rows)


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
