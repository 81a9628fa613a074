"""Row-level transformations for the raw, cleansed and curated layers, shared by batch jobs and streams.

Each function passes through the columns that it does not transform, such as ids and message positions.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions import requests
from logweir.functions.lines import is_blank, extract_log_time
from logweir.functions.sizes import kb_text
from logweir.functions.text import fingerprint, null_if_empty
from logweir.functions.times import log_to_layer_time
from logweir.operators.ordering import find_skewed_groups, repartition_evenly
from logweir.operators.parsing import with_fields
from logweir.sources.snapshot import read_table
from logweir.tables import CLEANSED_TEXT_COLUMNS, RAW_TEXT_COLUMNS

BAD_TIME = "bad_time"
# Display placeholder for null strings; never stored.
MISSING_MARKER = "Nan"


def raw_columns() -> list[Column]:
    """Return the raw layer's eight string columns, derived from the parsed fields of a line."""
    request_line = F.col("request_line")
    return [
        F.col("client_ip"),
        extract_log_time(F.col("log_time")).alias("datetime"),
        requests.extract_method(request_line).alias("method"),
        requests.strip_characters(requests.extract_target(request_line)).alias(
            "request"
        ),
        F.col("status_code"),
        F.col("size"),
        requests.strip_characters(
            requests.mark_missing_referrer(F.col("referrer"))
        ).alias("referrer"),
        F.col("user_agent"),
    ]


def to_raw(lines_df: DataFrame) -> DataFrame:
    """Parse every non-blank ``line`` into a raw row, without validation."""
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    return with_fields(lines_df.filter(~is_blank(F.col("line")))).select(
        *passthrough_cols, *raw_columns()
    )


def empty_as_null(rows: DataFrame, column_names: Iterable[str]) -> DataFrame:
    return rows.withColumns({name: null_if_empty(F.col(name)) for name in column_names})


def request_fingerprint() -> Column:
    """Return a fingerprint that is identical for duplicate raw rows."""
    return fingerprint(*map(F.col, RAW_TEXT_COLUMNS))


def deduplicate_requests(raw_df: DataFrame) -> DataFrame:
    """Return the distinct raw rows without ids. Rows are compared after raw-layer normalization."""
    return empty_as_null(raw_df.select(*RAW_TEXT_COLUMNS), RAW_TEXT_COLUMNS).distinct()


def _cleansed_columns() -> dict[str, Column]:
    return {
        "datetime": log_to_layer_time(F.col("datetime")),
        "size": kb_text(F.col("size")),
        "referer_present": requests.referrer_flag(F.col("referrer")),
    }


def to_cleansed(timed_raw_df: DataFrame) -> DataFrame:
    """Keep raw rows from `with_log_time` with a valid time, and derive the cleansed time, size and referrer flag."""
    return (
        timed_raw_df.filter(F.col("second").isNotNull())
        .withColumns(_cleansed_columns())
        .drop("referrer")
    )


def deduplicate_hot_keys(raw_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Deduplicate rows whose (client, timestamp) key exceeds roughly `skew_threshold` rows, keeping the lowest id.

    Duplicates are combined map-side, so even a line that makes up a third of the log cannot skew `cleanse_or_reject`.
    Hot key detection reads only three narrow columns. If there are no hot keys, the input is returned unchanged.
    """
    key_cols = ["client_ip", "datetime"]
    hot_key_hashes = find_skewed_groups(raw_df, key_cols, ["row_id"], skew_threshold)
    if not hot_key_hashes:
        return raw_df
    is_hot_key = F.xxhash64(*key_cols).isin(hot_key_hashes)
    deduplicated_df = (
        raw_df.filter(is_hot_key)
        .groupBy(*raw_df.drop("row_id").columns)
        .agg(F.min("row_id").alias("row_id"))
    )
    return raw_df.filter(~is_hot_key).unionByName(deduplicated_df)


def cleanse_or_reject(
    timed_raw_df: DataFrame, rows_per_day: Mapping[object, int]
) -> DataFrame:
    """Deduplicate raw rows from `with_log_time` in one shuffle, then cleanse each or mark it ``rejected`` as is.

    Days are split into tasks according to `rows_per_day`. Duplicates share a day, so they land in the same task,
    where a single sort both identifies them and leaves the rows in write order.
    """
    is_rejected = F.col("rejected")
    normalized_df = empty_as_null(timed_raw_df, RAW_TEXT_COLUMNS).select(
        "row_id", "log_date", "second", *RAW_TEXT_COLUMNS
    )
    dedup_window = Window.partitionBy(
        "rejected", "log_date", *RAW_TEXT_COLUMNS, "task"
    ).orderBy(F.asc_nulls_last("row_id"))
    deduplicated_df = (
        repartition_evenly(normalized_df, "log_date", rows_per_day, RAW_TEXT_COLUMNS)
        .withColumn("rejected", F.col("second").isNull())
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter(F.col("copy_no") == 1)
        .drop("copy_no", "task")
        .withColumns(
            {"reason": F.when(is_rejected, BAD_TIME), "referer_present": F.lit(None)}
        )
    )
    # Generate ids after the shuffle. Before it, a retried task could assign the same id to two rows.
    cleansed_cols = _cleansed_columns() | {"row_id": F.monotonically_increasing_id()}
    return deduplicated_df.withColumns(
        {
            name: F.when(is_rejected, F.col(name)).otherwise(expr)
            for name, expr in cleansed_cols.items()
        }
    )


def to_rejects(timed_raw_df: DataFrame) -> DataFrame:
    """Return the distinct rows that `to_cleansed` drops, each with its lowest ``row_id`` and the rejection reason."""
    invalid_df = empty_as_null(
        timed_raw_df.filter(F.col("second").isNull()), RAW_TEXT_COLUMNS
    )
    return (
        invalid_df.groupBy(*RAW_TEXT_COLUMNS)
        .agg(F.min("row_id").alias("row_id"))
        .withColumn("reason", F.lit(BAD_TIME))
    )


def to_curated(cleansed_df: DataFrame) -> DataFrame:
    """Convert empty strings to null and cast the status code to an integer, or null if it cannot be parsed."""
    return empty_as_null(cleansed_df, CLEANSED_TEXT_COLUMNS).withColumn(
        "status_code", F.col("status_code").try_cast("int")
    )


def mark_missing(rows: DataFrame) -> DataFrame:
    """Replace null strings with a display placeholder."""
    return rows.fillna(MISSING_MARKER)


def fill_missing_for_display(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the cleansed layer for display, with ``Nan`` in place of null strings."""
    return mark_missing(read_table(spark, snapshot, "cleansed_log_details"))
