"""Quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source.

Everything runs as built-in Spark expressions. Texts are read once, in full, and never shuffled.

A null, empty or blank text has no words and fails the fixed thresholds. A null language or source is treated as a
regular value. Ids are only passed through, so they may be null or duplicated. Identical documents get the same verdict
and count once in their cohort, so that mass duplicates cannot bias the fit. Empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from logweir.llm.lookups import document_key, join_lookup, anti_join
from logweir.llm.text import WORD, let, words
from logweir.sources.scratch import checkpoint, materialize

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Outlier detection features, transformed to be roughly normal, each mapped to the spread considered insignificant.
STATISTICS = {
    "ln(n_words)": 0.75,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. `confidence` is the fraction of normally distributed documents within the distance limit.

    A language and source pair with fewer than `min_cohort` distinct documents is compared against the whole language,
    falling back to the whole corpus. If the corpus is also too small, no document is flagged as an outlier.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    confidence: float = 0.9999
    min_cohort: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the `text_statistics` fields, ``base_failed``, ``distance`` and ``kept`` for each input row.

    ``distance`` is the Mahalanobis distance from the cohort's robust centre; it is null for a document that failed
    the fixed thresholds or has no cohort.
    """
    verdicts = _compute_verdicts(docs, rules)
    return verdicts.select("doc.doc_id", *verdicts.columns[1:])


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    return anti_join(
        docs,
        document_key("lang", "source"),
        _compute_verdicts(docs, rules).filter("NOT kept").select("doc"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of word, character and line counts.

    Fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines`` (non-blank
    lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by
    5-grams that occur more than once).
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(all_words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _window_hashes(all_words), _words_in_repeated_windows
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.array(words(text), non_blank_lines),
        lambda parts: build_counts(parts[0], parts[1]),
    )


def _window_hashes(all_words: Column) -> Column:
    num_ngrams = F.greatest(F.size(all_words) - (REPEAT_WINDOW - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(all_words, offset + 1, num_ngrams) for offset in range(REPEAT_WINDOW))
    )
    return F.transform(ngrams, lambda ngram: F.xxhash64(ngram))


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this runs in O(n log n)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # The last start has no successor, and `least` ignores the resulting null.
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    ngrams = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    doc_stats = docs.select(
        document_key("lang", "source").alias("doc"),
        F.struct("lang", "source").alias("origin"),
        text_statistics(F.col("text")).alias("counts"),
    )
    count_columns = doc_stats.schema["counts"].dataType.names
    base_failed = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features = (
        materialize(doc_stats)
        .select("doc", "origin", "counts.*")
        .withColumn("base_failed", F.expr(base_failed))
        .withColumn(
            "point", F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS)))
        )
    )
    valid_features = features.filter("NOT base_failed").selectExpr(
        "origin", "doc.content AS member", "point"
    )
    points = checkpoint(valid_features.distinct())
    cohorts = checkpoint(_assign_cohorts(points, rules.min_cohort))
    scoring_cohorts = cohorts.select("origin", "cohort")
    memberships = cohorts.select("origin", F.explode("within").alias("cohort"))
    memberships = join_lookup(
        memberships,
        scoring_cohorts.select("cohort").distinct(),
        "cohort",
        spread_by="origin",
    )
    training_points = checkpoint(
        join_lookup(points, memberships, "origin", spread_by="member").drop("origin")
    )
    models = fit_robust_covariance(
        training_points, list(STATISTICS.values()), rules.support
    )
    models = join_lookup(scoring_cohorts, models, "cohort", spread_by="origin")
    squared_distance = squared_mahalanobis(len(STATISTICS))
    threshold = chi_square_quantile(rules.confidence, len(STATISTICS))
    return join_lookup(features, models, "origin", "left", spread_by="doc").select(
        "doc",
        *count_columns,
        "base_failed",
        F.round(F.sqrt(F.abs(squared_distance)), 6).alias("distance"),
        (
            ~F.col("base_failed")
            & F.coalesce(squared_distance <= threshold, F.lit(True))
        ).alias("kept"),
    )


def _assign_cohorts(points: DataFrame, min_cohort: int) -> DataFrame:
    """Return each ``origin`` with its enclosing cohorts (``within``) and the narrowest ``cohort`` with enough points."""
    grouping_levels = (["origin.lang", "origin.source"], ["origin.lang"], [])
    cohort_keys = F.array(
        *(
            F.to_json(F.array(*(F.col(name).cast("string") for name in names)))
            for names in grouping_levels
        )
    )
    origin_counts = checkpoint(
        points.groupBy("origin").count().withColumn("within", cohort_keys)
    )
    candidates = origin_counts.select(
        "*", F.posexplode("within").alias("width", "cohort")
    )
    cohort_sizes = candidates.groupBy("cohort").agg(F.sum("count").alias("size"))
    narrowest_cohort = F.min_by(
        "cohort", F.when(F.col("size") >= min_cohort, F.col("width"))
    )
    candidates_with_size = join_lookup(
        candidates, cohort_sizes, "cohort", spread_by="origin"
    )
    return candidates_with_size.groupBy("origin", "within").agg(
        narrowest_cohort.alias("cohort")
    )
