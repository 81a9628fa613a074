"""Snapshots: directories containing one Parquet dataset per table, named ``<table>.parquet``.

Every function with the signature ``(spark, snapshot)`` runs a job or report on such a directory without
modifying it.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir import tables

SNAPSHOT_COLUMNS = {
    "access_lines": {"line_id": "bigint", "source_file": "string", "line": "string"},
    "topic_messages": tables.LANDED_MESSAGES.columns,
    "raw_log_details": tables.RAW.columns,
    "cleansed_log_details": tables.CLEANSED.columns,
    "curated_log_details": tables.CURATED.columns,
    "device_hour_history": tables.PER_DEVICE.columns,
    "crawler_labels": {
        "client_ip": "string",
        "is_crawler": "boolean",
        "reviewed_on": "date",
    },
}


def table_location(snapshot: str, table_name: str) -> str:
    return f"{snapshot}/{table_name}.parquet"


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    return spark.read.schema(tables.ddl(SNAPSHOT_COLUMNS[table_name])).parquet(
        table_location(snapshot, table_name)
    )
