"""HTTP status reports: status code counts, server error episodes and error recovery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.requests import is_success, is_server_error
from logweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    format_hour_label,
    to_timestamp_ntz,
)
from logweir.operators.joins import prefilter_for_join
from logweir.operators.timeline import timed_requests
from logweir.sources.scratch import checkpoint, checkpoint_and_count
from logweir.sources.snapshot import read_table

STATUS_CLASSES = {"no_2xx": 200, "no_3xx": 300, "no_4xx": 400, "no_5xx": 500}
EPISODE_SLOT = 5 * MINUTE
# A slot is bad if its server error rate is at least 1 / BAD_SLOT_ONE_ERROR_IN.
BAD_SLOT_ONE_ERROR_IN = 10


def count_by_method_and_status(curated: DataFrame) -> DataFrame:
    """Count each client's requests by method and status code, with their share of the client's total."""
    counts = curated.groupBy("client_ip", "method", "status_code").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("referer_present") == "Y").alias("with_referrer"),
    )
    # Each window partition has one row per method and status code, regardless of the client's request volume.
    client_total = F.sum("requests").over(Window.partitionBy("client_ip"))
    return counts.withColumn("client_share", F.col("requests") / client_total)


def count_status_classes(curated: DataFrame) -> DataFrame:
    """Count hourly responses by status class, with the server error rate and the number of affected clients."""
    status = F.col("status_code")
    hourly_counts = (
        timed_requests(curated)
        .groupBy("hour")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(status.between(min_code, min_code + 99)).alias(name)
                for name, min_code in STATUS_CLASSES.items()
            ),
            F.count_distinct(F.when(is_server_error(status), F.col("client_ip"))).alias(
                "clients_hit"
            ),
        )
    )
    return hourly_counts.select(
        format_hour_label(F.col("hour")).alias("day_hour"),
        "requests",
        *STATUS_CLASSES,
        (F.col("requests") - sum(map(F.col, STATUS_CLASSES))).alias("no_other"),
        (F.col("no_5xx") / F.col("requests")).alias("error_rate"),
        "clients_hit",
    )


def find_error_episodes(curated: DataFrame) -> DataFrame:
    """Group consecutive bad five-minute slots into episodes, with request, error and affected client counts."""
    requests = timed_requests(curated).withColumn(
        "slot", floor_to(F.col("second"), EPISODE_SLOT)
    )
    is_error = is_server_error(F.col("status_code"))
    # Gaps and islands: consecutive slots have the same offset from their row number.
    # The unpartitioned window covers only bad slots, at most 288 per day.
    bad_slots = checkpoint(
        requests.groupBy("slot")
        .agg(F.count("*").alias("requests"), F.count_if(is_error).alias("errors"))
        .filter(F.col("errors") * BAD_SLOT_ONE_ERROR_IN >= F.col("requests"))
        .withColumn(
            "episode",
            F.col("slot") - F.row_number().over(Window.orderBy("slot")) * EPISODE_SLOT,
        )
    )
    episodes = bad_slots.groupBy("episode").agg(
        to_timestamp_ntz(F.min("slot")).alias("episode_start"),
        to_timestamp_ntz(F.max("slot") + EPISODE_SLOT).alias("episode_end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    )
    affected_clients = (
        requests.filter(is_error)
        .select("slot", "client_ip")
        .distinct()
        .join(bad_slots, "slot")
    )
    client_counts = affected_clients.groupBy("episode").agg(
        F.count_distinct("client_ip").alias("clients_hit")
    )
    return episodes.join(client_counts, "episode").drop("episode")


def find_recoveries(curated: DataFrame, max_wait_seconds: int = HOUR) -> DataFrame:
    """Match each server error to the same client's next successful identical request within `max_wait_seconds`.

    To avoid joining each error to all later successes, both are unioned and aggregated to one row per second. A
    window per client, request and day then finds the next success. Successes at the start of a day are also
    replicated into the previous day's partition, so that matches can cross midnight.
    """
    key_cols = ["client_ip", "request"]
    status = F.col("status_code")
    second = F.col("second")
    valid_requests = curated.dropna(subset=key_cols)
    errors, error_count = checkpoint_and_count(
        timed_requests(valid_requests.filter(is_server_error(status))).select(
            "row_id", *key_cols, second
        )
    )
    successes = timed_requests(
        prefilter_for_join(
            valid_requests.filter(is_success(status)), errors, key_cols, error_count
        )
    )
    lookback_days = F.sequence(
        floor_to(second - max_wait_seconds, DAY), floor_to(second, DAY), F.lit(DAY)
    )
    timeline = (
        successes.select(
            *key_cols,
            second,
            F.explode(lookback_days).alias("day"),
            F.col("row_id").alias("answer_id"),
        )
        .unionByName(
            errors.select(
                *key_cols,
                second,
                floor_to(second, DAY).alias("day"),
                F.lit(True).alias("failed"),
            ),
            allowMissingColumns=True,
        )
        .groupBy(*key_cols, "day", second)
        .agg(F.min("answer_id").alias("answer_id"), F.bool_or("failed").alias("failed"))
    )
    lookahead_window = (
        Window.partitionBy(*key_cols, "day")
        .orderBy(second.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    success_event = F.when(
        F.col("answer_id").isNotNull(), F.struct(second, "answer_id")
    )
    recoveries = (
        timeline.withColumn(
            "next_answer",
            F.last(success_event, ignorenulls=True).over(lookahead_window),
        )
        .withColumn("wait_seconds", F.col("next_answer.second") - second)
        .filter(F.col("failed") & (F.col("wait_seconds") <= max_wait_seconds))
        .select(
            *key_cols,
            second,
            F.col("next_answer.answer_id").alias("recovery_row_id"),
            "wait_seconds",
        )
    )
    return errors.join(recoveries, [*key_cols, "second"], "left").select(
        "row_id", *key_cols, "recovery_row_id", "wait_seconds"
    )


def client_method_status_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each client's requests by method and status code."""
    return count_by_method_and_status(
        read_table(spark, snapshot, "curated_log_details")
    )


def hourly_status_classes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count hourly responses by status class, with the server error rate."""
    return count_status_classes(read_table(spark, snapshot, "curated_log_details"))


def server_error_episodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find periods with a sustained high server error rate."""
    return find_error_episodes(read_table(spark, snapshot, "curated_log_details"))


def error_recovery(spark: SparkSession, snapshot: str) -> DataFrame:
    """For each server error, find when the same request next succeeded for the same client."""
    return find_recoveries(read_table(spark, snapshot, "curated_log_details"))
