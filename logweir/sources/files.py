"""Readers and writers for log files and folders of CSV files with headers."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import replace_if_present
from logweir.session import session_setting
from logweir.tables import Table, from_stored_names, stored_ddl, to_stored_names

# With doubled quotes and no trimming, strings round-trip unchanged, except that empty strings are read as null.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Values may contain line breaks, so CSV files are not splittable. The upper bound keeps a file near one input split.
MIN_ROWS_PER_FILE = 4_000
MAX_ROWS_PER_FILE = 500_000
# Target Parquet file size for compaction.
TARGET_FILE_BYTES = 128 << 20
# Uncompressed CSV is about ten times the size of its table, so exports of tables above this size are gzipped.
GZIP_CSV_MIN_BYTES = 4 << 20
# A compressed log split of this size holds about as many rows as a default-sized split of plain text.
SMALL_SPLIT_BYTES = 16 << 20
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": SMALL_SPLIT_BYTES}

_OPEN_FILES_PER_TASK = 8
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FIVE"}
_CSV_READ_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits for copying files into a partitioned table, as each task sorts its input."""
    return session_setting(
        spark, "spark.sql.files.maxPartitionBytes", str(SMALL_SPLIT_BYTES)
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers for tasks that each write few partitions.

    A task falls back to sorting only if it needs more open files than the limit allows.
    """
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_OPEN_FILES_PER_TASK)
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed log files into ``line_id``, ``source_file`` and ``line`` columns.

    A filter on ``source_file`` prunes the other files from the scan, provided ``line_id`` is not used.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``source_file`` and ``file_bytes`` for every non-empty file, without reading its contents."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("length").alias("file_bytes"),
    )


def write_lines(
    lines: DataFrame, folder: str, mode: str = "overwrite", gzip: bool = False
) -> None:
    r"""Write the non-null ``line`` values to a folder as UTF-8 text, overwriting or appending according to `mode`.

    Embedded line breaks are escaped as ``\n`` or ``\r``, as web servers do, so each row stays on one line.
    Gzip files are not splittable, so their line count is capped.
    """
    escaped_line = replace_if_present(F.col("line"), {"\n": r"\n", "\r": r"\r"})
    options = _GZIP_OPTIONS | {"maxRecordsPerFile": MAX_ROWS_PER_FILE} if gzip else {}
    lines.filter(F.col("line").isNotNull()).select(escaped_line).write.mode(
        mode
    ).options(**options).text(folder)


def rows_per_file(spark: SparkSession, total_rows: int) -> int:
    """Return the rows per file that give each core one file to read, clamped to the minimum and maximum."""
    return min(
        max(total_rows // spark.sparkContext.defaultParallelism + 1, MIN_ROWS_PER_FILE),
        MAX_ROWS_PER_FILE,
    )


def write_csv(
    rows: DataFrame,
    table: Table,
    folder: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    mode: str = "overwrite",
    gzip: bool = False,
) -> None:
    """Write the table's columns to a folder as CSV files with headers, overwriting or appending according to `mode`."""
    writer = (
        to_stored_names(rows.select(*table.columns))
        .write.mode(mode)
        .options(**_GZIP_OPTIONS if gzip else {})
    )
    writer.options(header=True, maxRecordsPerFile=max_rows_per_file, **CSV_DIALECT).csv(
        folder
    )


def write_single_csv(rows: DataFrame, table: Table, folder: str) -> None:
    """Overwrite a folder with a single CSV file with a header, preserving row order.

    A single file needs a single writer task, but ``coalesce(1)`` would also move the upstream computation and sort
    into that task. Here they run in parallel, and the final task only sorts by a numeric row ID and writes.
    """
    indexed_rows = to_stored_names(rows.select(*table.columns)).withColumn(
        "place", F.monotonically_increasing_id()
    )
    writer = (
        indexed_rows.repartition(1)
        .sortWithinPartitions("place")
        .drop("place")
        .write.mode("overwrite")
    )
    writer.options(header=True, maxRecordsPerFile=0, **CSV_DIALECT).csv(folder)


def read_csv(
    spark: SparkSession, table: Table, folder: str, line_breaks: bool = True
) -> DataFrame:
    """Read a folder of CSV files with headers. A mismatched header or a malformed record fails the job.

    Pass ``line_breaks=False`` if no value contains a line break, so that large files can be split across tasks.
    """
    reader = spark.read.schema(stored_ddl(table.columns)).options(**_CSV_READ_OPTIONS)
    return from_stored_names(reader.option("multiLine", line_breaks).csv(folder))


def stream_csv(
    spark: SparkSession,
    table: Table,
    folder: str,
    files_per_batch: int,
    line_breaks: bool,
) -> DataFrame:
    """Read CSV files as they arrive in the folder. This is the streaming equivalent of `read_csv`."""
    reader = spark.readStream.schema(stored_ddl(table.columns)).options(
        **_CSV_READ_OPTIONS
    )
    return from_stored_names(
        reader.options(maxFilesPerTrigger=files_per_batch, multiLine=line_breaks).csv(
            folder
        )
    )
