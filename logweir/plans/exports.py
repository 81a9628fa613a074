"""Export per-device counts as a single CSV file, for consumers that cannot read a directory of part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.ordering import with_global_index
from logweir.operators.timeline import with_label_time
from logweir.sources.files import read_csv, write_single_csv
from logweir.tables import PER_DEVICE


def export_per_device(per_device_df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with a single CSV file sorted by hour, client and row ID, with nulls last."""
    sort_keys = [F.asc_nulls_last("hour"), F.asc_nulls_last("client_ip"), "row_id"]
    write_single_csv(
        with_label_time(per_device_df).orderBy(*sort_keys), PER_DEVICE, folder
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported rows and add ``record_no``, their one-based position in the file.

    The file is read in parallel unless it has multiline values, detected by an odd number of quotes on a line.
    """
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    is_multiline = not spark.read.text(folder).filter(has_unbalanced_quotes).isEmpty()
    records_df = read_csv(spark, PER_DEVICE, folder, is_multiline).select(
        "*",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
    )
    indexed_df = with_global_index(records_df, ["split_start", "place"], "record_no")
    return indexed_df.withColumn("record_no", F.col("record_no") + 1).drop(
        "split_start", "place"
    )
