"""The topic that carries log lines, one per message.

Consumers receive ``msg_partition``, ``msg_offset``, ``sent_at`` and ``payload``. Partition and offset identify a
message. Delivery is at-least-once.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.files import MAX_ROWS_PER_FILE
from logweir.sources.filesystem import StoragePath
from logweir.tables import LANDED_MESSAGES, ddl

MESSAGE_COLUMNS = LANDED_MESSAGES.columns


def to_payloads(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a newline-terminated UTF-8 ``payload``, dropping null lines."""
    payload = F.concat("line", F.lit("\n")).cast("binary")
    return (
        lines.filter(F.col("line").isNotNull())
        .withColumn("payload", payload)
        .drop("line")
    )


def _partition_of_file(num_partitions: int) -> Column:
    """Hash-partition by source file, since a topic guarantees ordering only within a partition."""
    return F.pmod(F.hash("source_file"), F.lit(num_partitions))


class Topic(ABC):
    @abstractmethod
    def publish(self, payloads: DataFrame) -> None:
        """Publish each ``payload`` without a key, ordered by ``line_id`` within each ``source_file``."""

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic, with source files distributed across the given number of `partitions`.

    Requires Spark's Kafka connector; `options` are passed through to its source and sink.
    """

    bootstrap_servers: str
    name: str
    partitions: int
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def records(self, payloads: DataFrame) -> DataFrame:
        """Build records for the Kafka sink. Ordering is only guaranteed per producer, so one task sends each file."""
        sorted_df = payloads.repartition("source_file").sortWithinPartitions(
            "source_file", "line_id"
        )
        return sorted_df.select(
            F.col("payload").alias("value"),
            _partition_of_file(self.partitions).alias("partition"),
        )

    @staticmethod
    def messages(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the lake's message schema."""
        return records.select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("sent_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def publish(self, payloads: DataFrame) -> None:
        idempotent_producer_options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        options = self._connection({"topic": self.name} | idempotent_producer_options)
        self.records(payloads).write.format("kafka").options(**options).save()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = self._connection(
            {"subscribe": self.name, "startingOffsets": "earliest"}
        )
        return self.messages(spark.readStream.format("kafka").options(**options).load())

    def _connection(self, defaults: dict[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files in shared storage, for use without a broker. Offsets are not contiguous."""

    folder: str
    partitions: int = 1

    def publish(self, payloads: DataFrame) -> None:
        (last_offset,) = (
            self.read(payloads.sparkSession).agg(F.max("msg_offset")).first()
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        self.deliver(
            payloads.orderBy("source_file", "line_id").select(
                _partition_of_file(self.partitions)
                .cast("bigint")
                .alias("msg_partition"),
                (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
                F.current_timestamp().alias("sent_at"),
                F.col("payload").cast("string").alias("payload"),
            )
        )

    def deliver(
        self, messages: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> None:
        """Append messages that already have a partition and offset, such as archived messages."""
        writer = messages.select(*MESSAGE_COLUMNS).write.mode("append")
        writer.option("maxRecordsPerFile", max_rows_per_file).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch."""
        StoragePath(spark, self.folder).make_folder()
        return spark.read.schema(ddl(MESSAGE_COLUMNS)).parquet(self.folder)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        StoragePath(spark, self.folder).make_folder()
        return spark.readStream.schema(ddl(MESSAGE_COLUMNS)).parquet(self.folder)
