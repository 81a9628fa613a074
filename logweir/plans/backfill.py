"""Initialize the state for incremental file loads and streams after a full run.

Incremental loads need to know which files and requests are already in the lake. The first one derives that state
from the raw table, so a lake that only uses full rebuilds avoids the cost.
"""

from pyspark.sql import functions as F

from logweir.operators.layers import request_fingerprint
from logweir.session import run_concurrently
from logweir.sources.journal import Journal, UnfinishedChangeError
from logweir.sources.lake import Lake, cluster_by_partition
from logweir.tables import FILE_LEDGER, RAW, SEEN_MESSAGES, SEEN_REQUESTS

FULL_RUNS = "full-runs"

_BACKFILL_MARKER = "backfill_is_new"


def mark_backfill_pending(lake: Lake) -> None:
    lake.note(_BACKFILL_MARKER).write_json(True)


def sync_backfill_state(lake: Lake) -> None:
    """If the raw table was rebuilt, overwrite the fingerprints and the file ledger to match its contents.

    Backfilled files are recorded as load 0, with only the ``raw_rows`` and ``rejected_rows`` counts populated.
    """
    if Journal(lake, FULL_RUNS).unfinished():
        raise UnfinishedChangeError("a full run stopped midway; run it again first")
    if not lake.note(_BACKFILL_MARKER).read_json():
        return
    raw_df = lake.in_slots(lake.read(RAW), F.col("second"))
    fingerprints_df = raw_df.select(
        request_fingerprint().alias("fingerprint"), "slot"
    ).distinct()
    ledger_df = raw_df.groupBy("source_file").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("second").isNull()).alias("rejected_rows"),
        F.lit(0).cast("bigint").alias("load_no"),
        *(
            F.lit(None).cast("bigint").alias(name)
            for name in ("lines", "new_rows", "duplicate_rows")
        ),
    )
    run_concurrently(
        lake.spark,
        lambda: lake.overwrite(
            SEEN_REQUESTS, cluster_by_partition(fingerprints_df, SEEN_REQUESTS)
        ),
        lambda: lake.overwrite(SEEN_MESSAGES, raw_df.limit(0)),
        lambda: lake.overwrite(FILE_LEDGER, ledger_df),
    )
    lake.note(_BACKFILL_MARKER).write_json(False)
