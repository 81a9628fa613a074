"""Completeness and duplicate checks for data ingested from the topic and the log files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.text import weighted_mode, fingerprint
from logweir.functions.times import DAY, HOUR, MINUTE, hour_of_day
from logweir.operators.messages import sent_date, with_line, with_timing
from logweir.operators.parsing import with_fields
from logweir.operators.timeline import with_line_time
from logweir.sources.snapshot import read_table
from logweir.tables import MESSAGE_KEY

LAG_LIMITS = {
    "over_a_minute": MINUTE,
    "over_ten_minutes": 10 * MINUTE,
    "over_an_hour": HOUR,
    "over_a_day": DAY,
}
# Offsets are aggregated hierarchically: in blocks of 2^16, then in blocks of 2^36, then per partition.
_BLOCK_BITS = (16, 36)


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count missing, redelivered and resent messages per topic partition.

    Topic partitions can be heavily skewed, so a partition's offsets are never sorted in a single window. Gaps are
    detected within blocks of offsets first, and then between the aggregated blocks.
    """
    zero = F.lit(0).cast("bigint")
    offset_ranges = (
        messages.groupBy(*MESSAGE_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.least(F.count("payload"), F.lit(1)).alias("payloads"),
        )
        .withColumns(
            {"first_offset": F.col("msg_offset"), "last_offset": F.col("msg_offset")}
        )
        .withColumns({"messages": zero + 1, "gaps": zero, "longest_gap": zero})
    )
    for bits in _BLOCK_BITS:
        offset_ranges = _merge_offset_ranges(
            offset_ranges.withColumn("block", F.shiftright("first_offset", bits)),
            "block",
        )
    payload_hash = F.when(F.col("payload").isNotNull(), fingerprint(F.col("payload")))
    payload_counts = messages.groupBy("msg_partition").agg(
        F.count_distinct(payload_hash).alias("distinct_payloads")
    )
    return (
        _merge_offset_ranges(offset_ranges)
        .join(payload_counts, "msg_partition")
        .select(
            "msg_partition",
            "deliveries",
            "messages",
            "first_offset",
            "last_offset",
            (
                F.col("last_offset") - F.col("first_offset") - F.col("messages") + 1
            ).alias("missing_offsets"),
            "gaps",
            "longest_gap",
            (F.col("payloads") - F.col("distinct_payloads")).alias("resent"),
        )
    )


def _merge_offset_ranges(offset_ranges: DataFrame, *block_columns: str) -> DataFrame:
    """Merge the offset ranges within each topic partition and optional block, counting the gaps between them."""
    offset_window = Window.partitionBy("msg_partition", *block_columns).orderBy(
        "first_offset"
    )
    return (
        offset_ranges.withColumn(
            "gap", F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1
        )
        .groupBy("msg_partition", *block_columns)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("deliveries", "messages", "payloads")
            ),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
            F.greatest(F.max("longest_gap"), F.max("gap")).alias("longest_gap"),
        )
    )


def count_lines_by_source(file_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct line in the log files and on the topic."""
    topic_lines = with_line(messages).select(*MESSAGE_KEY, "line").distinct()
    from_file = F.col("from_file")
    return (
        file_lines.select("line", F.lit(True).alias("from_file"))
        .unionByName(topic_lines.select("line", F.lit(False).alias("from_file")))
        .filter(F.col("line").isNotNull())
        .groupBy("line")
        .agg(
            F.count_if(from_file).alias("file_copies"),
            F.count_if(~from_file).alias("topic_copies"),
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each log file's most frequent date and completeness metrics for that date.

    A high ``silent_hours`` (hours with no lines) suggests a truncated file. A high ``stray_lines`` (lines from
    other dates) suggests a backlog or clock skew.
    """
    parsed = with_line_time(with_fields(lines))
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day(F.col("second")))
    daily_counts = parsed.groupBy("source_file", "log_date").agg(
        F.count("*").alias("lines"), F.bit_count(F.bit_or(hour_bit)).alias("hours")
    )
    has_timestamp = F.col("log_date").isNotNull()
    line_count = F.col("lines")
    file_stats = daily_counts.groupBy("source_file").agg(
        F.sum(line_count).alias("lines"),
        F.sum(F.when(has_timestamp, 0).otherwise(line_count)).alias("untimed_lines"),
        weighted_mode(
            F.when(has_timestamp, F.struct("log_date", "lines", "hours")), line_count
        ).alias("main_day"),
    )
    return file_stats.withColumns(
        {
            "main_date": F.col("main_day.log_date"),
            "stray_lines": F.col("lines")
            - F.col("untimed_lines")
            - F.zeroifnull("main_day.lines"),
            "silent_hours": 24 - F.zeroifnull("main_day.hours"),
        }
    ).drop("main_day")


def measure_lag(messages: DataFrame) -> DataFrame:
    """Count messages with negative lag and with lag above each threshold, per UTC send date.

    Lag is the time from the request to the message being sent. The counts show how much late data
    `logweir.streaming.windows.publish_closed_hours` would miss with a shorter or longer allowed lateness.
    """
    delay_ms = F.col("delay_ms")
    return (
        with_timing(messages)
        .select(*MESSAGE_KEY, sent_date(), delay_ms)
        .distinct()
        .groupBy("sent_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay_ms < 0).alias("early"),
            *(
                F.count_if(delay_ms > seconds * 1000).alias(name)
                for name, seconds in LAG_LIMITS.items()
            ),
            F.max(delay_ms).alias("longest_delay_ms"),
        )
    )


def log_file_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Audit each log file for missing hours, lines without a valid timestamp and lines from other dates."""
    return audit_files(read_table(spark, snapshot, "access_lines"))


def topic_delivery_lag(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the daily lag between request time and delivery to the topic."""
    return measure_lag(read_table(spark, snapshot, "topic_messages"))


def topic_offset_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Audit each topic partition for missing, redelivered and resent messages."""
    return audit_offsets(read_table(spark, snapshot, "topic_messages"))


def union_file_and_topic_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the deduplicated union of file and topic lines, with occurrence counts per source."""
    return count_lines_by_source(
        read_table(spark, snapshot, "access_lines"),
        read_table(spark, snapshot, "topic_messages"),
    )
