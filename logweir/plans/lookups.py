"""Smoke-test queries that check the stored tables are usable by downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.timeline import timed_counts
from logweir.sources.lake import Lake
from logweir.tables import CLEANSED, CONSUMPTION_SAMPLE, PER_DEVICE

FIRST_ROWS = 10


def first_per_device_rows(lake: Lake) -> DataFrame:
    """Return the first ten per-device rows, ordered by hour and client."""
    sorted_df = timed_counts(lake.read(PER_DEVICE)).orderBy(
        "hour", F.asc_nulls_last("client_ip")
    )
    return sorted_df.limit(FIRST_ROWS).select(*PER_DEVICE.columns)


def check_consumption(lake: Lake) -> DataFrame:
    """Return all cleansed requests for the clients in the first ten per-device rows.

    If a warehouse is configured, the result is written to it and read back.
    """
    clients_df = F.broadcast(first_per_device_rows(lake).select("client_ip"))
    requests_df = (
        lake.read(CLEANSED)
        .join(clients_df, "client_ip", "semi")
        .select(*CLEANSED.columns)
    )
    if not lake.warehouse:
        return requests_df
    lake.warehouse.write(CONSUMPTION_SAMPLE, requests_df, "overwrite")
    return lake.warehouse.read(lake.spark, CONSUMPTION_SAMPLE)
