"""SparkSession setup and helpers for jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. Sizing (master, memory, shuffle partitions) is left to spark-submit.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # For a large log, the streaming state of the open hourly windows does not fit on the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, listing partition directories on the driver is much faster than running a job with a task for each.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.hive.gatherFastStats": "false",
}


def build_session(options: Mapping[str, Any] | None = None) -> SparkSession:
    """Build the SparkSession for the CLI. `options` are Spark settings that extend or override the defaults."""
    conf = {**SESSION_DEFAULTS, **(options or {})}
    spark = SparkSession.builder.appName("logweir").config(map=conf).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        for key, value in LOCAL_DEFAULTS.items():
            spark.conf.set(key, conf.get(key, value))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring its previous value on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all of them, then returns their results or raises the first failure.
    """

    def run_in_session(action: Callable[[], Any]) -> Any:
        # A new thread inherits job groups and tags, but not the active session, which Spark uses to look up connectors.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]
