"""Helpers for starting streaming queries that write to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that is checkpointed in the lake under `name`.

    With a trigger `interval` such as ``"5 minutes"`` it keeps running; otherwise it processes the available data
    and stops. Spark replays an uncommitted batch on restart, so `write_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    return writer.option("checkpointLocation", f"{lake.root}/streams/{name}").start()


def idempotent_batch_writer(
    journal: Journal, job: Callable[[Change, DataFrame], object]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that applies each micro-batch as a single journal change."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with every new checkpoint, so include the query id to make the change name unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        change_name = f"stream-{query_id}-{batch_id}"
        if journal.was_started(change_name):
            # The job may skip a retried batch, but a stateful query only commits state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        journal.apply(change_name, lambda change: job(change, batch_df))

    return write_batch
