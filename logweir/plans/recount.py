"""Recompute hourly counts from the curated table for days changed by a merge or reload."""

from datetime import date

from pyspark.sql import functions as F

from logweir.functions.times import to_date
from logweir.operators.hourly import count_per_device
from logweir.operators.timeline import timed_requests
from logweir.plans.increments import replace_hourly_counts
from logweir.sources.journal import Change, Journal
from logweir.sources.lake import Lake, cluster_by_partition, count_rows_by_partition
from logweir.tables import CURATED, PER_DEVICE


def reaggregate_days(lake: Lake, start_date: date, end_date: date) -> None:
    """Recompute per-device and across-device counts from curated rows, only for the inclusive date range.

    Per-device rows in the range get new IDs, and counts are deleted for days with no curated rows. Rerunning
    produces the same counts.
    """

    def recompute_counts(change: Change) -> None:
        date_range = change.step("days", lambda: [str(start_date), str(end_date)])
        details_df = lake.read(CURATED).filter(F.col("log_date").between(*date_range))
        stored_df = lake.read(PER_DEVICE).filter(
            to_date(F.col("slot")).between(*date_range)
        )
        old_slots = change.step(
            "slots", lambda: list(count_rows_by_partition(stored_df, PER_DEVICE))
        )
        counts_df = cluster_by_partition(
            lake.placed(PER_DEVICE, count_per_device(timed_requests(details_df))),
            PER_DEVICE,
        )
        per_device_df = change.stage_with_ids(PER_DEVICE.name, lambda: counts_df)
        new_slots = count_rows_by_partition(per_device_df, PER_DEVICE).keys()
        replace_hourly_counts(
            change, per_device_df, new_slots, vacated=set(old_slots) - new_slots
        )

    Journal(lake).apply_anew("recount", recompute_counts)
