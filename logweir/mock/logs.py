"""Jobs that write log files for load tests, in a format that the raw layer can ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.draws import DEFAULT_SEED
from logweir.mock.growth import grow_log, replace_with_duplicates, with_line_hash
from logweir.mock.shifting import classify_lines
from logweir.operators.parsing import normalize_lines
from logweir.operators.sampling import shuffle_rows
from logweir.session import run_concurrently
from logweir.settings import MockTrafficSettings
from logweir.sources.files import read_log_files, write_lines
from logweir.sources.scratch import scratch_folder
from logweir.sources.snapshot import read_table


def grow_log_files(
    spark: SparkSession,
    growth: MockTrafficSettings,
    output_folder: str,
    unusable_folder: str,
) -> DataFrame:
    """Scale up the sample log files, write the generated lines to `output_folder` and return them."""
    return write_grown_log(
        read_log_files(spark, growth.sample_folder),
        growth,
        output_folder,
        unusable_folder,
    )


def write_grown_log(
    sample_df: DataFrame,
    growth: MockTrafficSettings,
    output_folder: str,
    unusable_folder: str,
) -> DataFrame:
    """Overwrite `output_folder` with the shuffled, scaled-up log and `unusable_folder` with unusable sample lines."""

    def generate_and_write() -> DataFrame:
        generated_df = grow_log(
            sample_df, growth.target_lines, growth.duplicate_percentage, growth.seed
        )
        write_shuffled(generated_df, output_folder, growth.seed, growth.gzip)
        return generated_df.drop("copy_no")

    unusable_df = classify_lines(sample_df.select("line")).filter(~F.col("usable"))
    return run_concurrently(
        sample_df.sparkSession,
        generate_and_write,
        lambda: write_lines(unusable_df, unusable_folder),
    )[0]


def write_shuffled(
    lines_df: DataFrame, folder: str, seed: int = DEFAULT_SEED, gzip: bool = False
) -> None:
    """Overwrite `folder` with the lines in random order. Duplicates are placed independently of their originals."""
    write_lines(
        shuffle_rows(lines_df.select("line", "copy_no"), ["line", "copy_no"], seed),
        folder,
        gzip=gzip,
    )


def grow_log_to_target(spark: SparkSession, snapshot: str) -> DataFrame:
    """Scale the log to twice its number of distinct usable lines, with 10% duplicates."""
    folder = scratch_folder(spark, "grown")
    lines_df = read_table(spark, snapshot, "access_lines")
    growth = MockTrafficSettings(sample_folder=f"{folder}/sample")
    write_lines(lines_df, growth.sample_folder, gzip=growth.gzip)
    # Text files do not store ids, so restore them from the snapshot by joining on the line hash.
    line_ids_df = (
        with_line_hash(lines_df)
        .groupBy("family")
        .agg(F.min("line_id").alias("line_id"))
    )
    sample_df = with_line_hash(
        read_log_files(spark, growth.sample_folder).select("line")
    ).join(line_ids_df, "family", "left")
    return write_grown_log(sample_df, growth, f"{folder}/log", f"{folder}/unusable")


def inject_duplicates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write and return a log with exactly 10% duplicate lines, for testing deduplication."""
    with_duplicates_df = replace_with_duplicates(
        read_table(spark, snapshot, "access_lines")
    )
    write_shuffled(with_duplicates_df, f"{scratch_folder(spark, 'planted')}/log")
    return with_duplicates_df


def render_access_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rewrite the log with eleven fields and consistent quoting in every line."""
    normalized_df = normalize_lines(read_table(spark, snapshot, "access_lines"))
    write_lines(normalized_df, f"{scratch_folder(spark, 'rendered')}/log")
    return normalized_df.select("line_id", F.col("line").alias("rendered"))
