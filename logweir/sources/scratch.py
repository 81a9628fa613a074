"""Intermediate results that survive executor loss.

Operations that truncate lineage write to the shared directory set by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweir.session import session_setting
from logweir.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If it is unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="logweir-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a directory under the shared one. It is not cleaned up, as returned DataFrames may still read from it."""
    return ManagedFolder(
        spark, f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, **options: str | int) -> DataFrame:
    """Write `df` to Parquet with the given writer `options` and read it back, so later scans can prune columns."""
    spark = df.sparkSession
    location = f"{scratch_folder(spark, 'rows')}/data"
    df.write.options(**options).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Cheaper than `materialize`; intended for iterative steps."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.count()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files after each action. Intended for steps that materialize their results.

    The files would otherwise accumulate until the driver runs garbage collection. The setting is session-wide.
    """
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
