"""Route templates such as ``/item/*/*``, inferred from request paths."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.requests import is_failure, extract_path, section_of
from logweir.functions.text import weighted_mode, full_match
from logweir.operators.ordering import top_n_per_group
from logweir.sources.scratch import materialize
from logweir.sources.snapshot import read_table

WILDCARD = "*"
# At a high-cardinality position, a segment stays literal if it occurs in at least this share and number of paths.
COMMON_WORD_ONE_PATH_IN = 5
COMMON_WORD_PATHS = 3


@dataclass(frozen=True)
class RouteRules:
    """Thresholds that separate literal segments from parameters, and routes from noise. They never drop requests.

    A position with more than `max_fixed_words` distinct values is a parameter. A first segment is noise, such as a
    typo or a scanner probe, only if it reaches neither `min_section_requests` nor `min_section_share` of all requests.
    """

    max_fixed_words: int = 8
    min_section_share: float = 0.0003
    min_section_requests: int = 25


def assign_templates(raw: DataFrame, rules: RouteRules = RouteRules()) -> DataFrame:
    """Return every distinct ``path`` with its ``requests`` and ``failed`` counts and its ``template``.

    Paths are grouped by first segment and segment count. A later segment becomes a wildcard if it is numeric, or if
    its position has high cardinality within the group and its value is not frequent there. Frequencies are counted
    over distinct paths, so a popular item does not become its own route. All positions are inferred at once,
    regardless of path length.
    """
    paths_df = materialize(
        raw.filter(F.col("request").startswith("/"))
        .groupBy(extract_path(F.col("request")).alias("path"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_failure(F.col("status_code").try_cast("int"))).alias(
                "failed"
            ),
        )
    )
    segments = F.split(F.substr("path", F.lit(2)), "/")
    in_section = section_of(F.col("path")) == F.col("section")
    segmented_df = paths_df.join(
        _find_main_sections(paths_df, rules), in_section, "left"
    ).withColumns(
        {
            "segments": segments,
            "length": F.size(segments),
            "section": F.coalesce("section", F.lit(WILDCARD)),
        }
    )
    literal_segments = F.coalesce("fixed_words", F.array())
    template_segments = F.transform(
        "segments",
        lambda segment, position: F.when(position == 0, F.col("section"))
        .when(
            F.array_contains(
                literal_segments,
                F.struct(position.alias("position"), segment.alias("word")),
            ),
            segment,
        )
        .otherwise(WILDCARD),
    )
    return segmented_df.join(
        _find_literal_segments(segmented_df, rules.max_fixed_words),
        ["section", "length"],
        "left",
    ).select(
        *paths_df.columns,
        F.concat(F.lit("/"), F.array_join(template_segments, "/")).alias("template")
    )


def _find_main_sections(paths_df: DataFrame, rules: RouteRules) -> DataFrame:
    """Return non-numeric first segments with enough traffic, materialized so Spark can size or split the join."""
    sections_df = paths_df.groupBy(section_of(F.col("path")).alias("section")).agg(
        F.sum("requests").alias("requests")
    )
    min_requests = F.least(
        paths_df.agg(F.sum("requests") * rules.min_section_share).scalar(),
        F.lit(rules.min_section_requests),
    )
    return materialize(
        sections_df.filter(
            (F.col("requests") >= min_requests) & ~_is_number(F.col("section"))
        ).select("section")
    )


def _find_literal_segments(segmented_df: DataFrame, max_fixed_words: int) -> DataFrame:
    """Return each path group's literal segments and their positions. Only a position's top values can qualify."""
    position_key = ["section", "length", "position"]
    segment_counts_df = (
        segmented_df.select(
            "section", "length", F.posexplode("segments").alias("position", "word")
        )
        .filter(F.col("position") > 0)
        .groupBy(*position_key, "word")
        .agg(F.count("*").alias("paths"))
    )
    position_stats_df = segment_counts_df.groupBy(*position_key).agg(
        F.count("*").alias("variety"), F.sum("paths").alias("family_paths")
    )
    top_segments_df = top_n_per_group(
        segment_counts_df,
        position_key,
        [F.desc("paths"), "word"],
        max(max_fixed_words, COMMON_WORD_ONE_PATH_IN),
    )
    is_common = F.col("paths") >= F.greatest(
        F.col("family_paths") / COMMON_WORD_ONE_PATH_IN, F.lit(COMMON_WORD_PATHS)
    )
    return (
        top_segments_df.join(position_stats_df, position_key)
        .filter(
            ((F.col("variety") <= max_fixed_words) | is_common)
            & ~_is_number(F.col("word"))
        )
        .groupBy("section", "length")
        .agg(F.collect_list(F.struct("position", "word")).alias("fixed_words"))
    )


def _is_number(segment: Column) -> Column:
    return full_match(segment, r"\d+")


def report_routes(raw: DataFrame, rules: RouteRules = RouteRules()) -> DataFrame:
    """Count requests, failures and distinct paths per template, with its most requested path as an example."""
    return (
        assign_templates(raw, rules)
        .groupBy("template")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed"),
            F.count("*").alias("paths"),
            weighted_mode(F.col("path"), F.col("requests")).alias("example_path"),
        )
    )


def request_templates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report traffic per route template."""
    return report_routes(read_table(spark, snapshot, "raw_log_details"))
