"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, corpus_dir)``, where ``corpus_dir`` contains the corpus tables. Stage output is
materialized as Parquet to avoid recomputation. Every stage except the last preserves its input columns.

The first stage drops documents with null, empty or very short text; long texts are never truncated. Null ids,
languages and sources are treated as ordinary values. The second stage removes duplicate rows. Mixing repeats a
document once per epoch, keeping its id. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir.llm.decontamination import drop_contaminated
from logweir.llm.mixing import mix_sources
from logweir.llm.quality import drop_low_quality
from logweir.llm.sharding import write_balanced_shards
from logweir.llm.simhash import drop_near_duplicates
from logweir.llm.trials import TRAINING_MIX, TRAINING_SHARDS, read_corpus_table
from logweir.sources.scratch import materialize, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality thresholds or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, corpus_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count."""
    return mix_sources(docs, TRAINING_MIX)


def shard(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Write shards balanced by byte size and return their documents with ``shard`` and ``slot`` columns."""
    return write_balanced_shards(
        docs, TRAINING_SHARDS, str(scratch_folder(spark, "shards"))
    ).read()


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the rows of the training shards."""
    docs = read_corpus_table(spark, corpus_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    return docs
