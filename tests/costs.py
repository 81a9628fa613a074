"""Helpers for measuring the shuffle and memory usage that Spark reports for its jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0
    task_memory: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffle writes and summed peak task memory for jobs in the block. Metrics are populated on exit."""
    tag, metrics = uuid.uuid4().hex, ShuffleMetrics()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows += attempt.shuffleWriteRecords()
        metrics.bytes += attempt.shuffleWriteBytes()
        metrics.task_memory += attempt.peakExecutionMemory()


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    sizes = {}
    for folder in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(folder).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
