"""Run the operators on a snapshot's full ``documents``, ``pages`` and ``benchmark`` tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.decontamination import contamination_report
from logweir.llm.line_dedup import dedup_lines
from logweir.llm.mixing import Mixture, plan_mix
from logweir.llm.quality import evaluate_quality
from logweir.llm.sharding import ShardSet, stored_size
from logweir.llm.simhash import near_duplicate_groups
from logweir.llm.surrogates import replace_personal_data
from logweir.llm.url_filter import apply_url_rules
from logweir.llm.warc import payload_index, read_archives, write_archives
from logweir.sources.scratch import scratch_folder
from logweir.sources.snapshot import table_location

TRAINING_MIX = Mixture(weights=(3, 1, 2), scale=1.5, max_epochs=2)
TRAINING_SHARDS = 8

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Spark redacts settings with "secret" in their name from its logs. The default key is public and for trial runs only.
SURROGATE_KEY_SETTING = "spark.logweir.surrogates.secret"
_DEMO_KEY = "not a secret"

# Snapshots do not record when their pages were fetched.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def read_corpus_table(
    spark: SparkSession, snapshot: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_location(snapshot, table_name))


def personal_data_surrogates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of mentions replaced."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
    return replace_personal_data(
        read_corpus_table(spark, snapshot).select("doc_id", "text"), key
    )


def benchmark_contamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for some word substitutions."""
    return contamination_report(
        read_corpus_table(spark, snapshot),
        read_corpus_table(spark, snapshot, "benchmark"),
    )


def simhash_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_corpus_table(spark, snapshot))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, snapshot), TRAINING_MIX)


def quality_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the fixed thresholds and outlier checks."""
    verdicts = evaluate_quality(read_corpus_table(spark, snapshot))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(*leading_columns, *verdicts.drop(*leading_columns).columns)


def warc_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write all pages to segmented archives, read them back, and return each page's payload length and digest."""
    location = f"{scratch_folder(spark, 'warc')}/archives"
    write_archives(read_corpus_table(spark, snapshot, "pages"), location, _UNKNOWN_DATE)
    return payload_index(read_archives(spark, location))


def url_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return apply_url_rules(
        read_corpus_table(spark, snapshot, "pages").select("page_id", "url"), rules
    ).drop("url")


def deduplicated_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_corpus_table(spark, snapshot).select("doc_id", "text"))


def shard_index(shards: ShardSet) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text as read from the shard files.

    The sharding strategy (``law``) is ``bytes``: shards are balanced by size. A row's placement after adding a shard
    cannot be derived from its ID, so ``grown_shard`` is null.
    """
    return shards.read().select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
