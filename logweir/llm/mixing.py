"""Weighted mixing of sources with word-level budgets.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its documents are sorted by
a seeded hash and selected until the cumulative word count reaches the budget; the document at the cutoff is truncated.
Results do not depend on partitioning, so reruns are deterministic.

A null source is treated as a separate source. Documents without words, including null texts, are never selected. Ids
may be null or duplicated. Rows with the same id and text tie in the sort order; at a cutoff they split the remaining
budget evenly, rounded down. Empty input produces an empty result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.lookups import (
    column,
    join_lookup,
    unique_column_name,
    with_lookup_entry,
)
from logweir.llm.text import first_words, word_count
from logweir.operators.ordering import with_global_index
from logweir.session import shuffle_partitions
from logweir.sources.scratch import checkpoint, materialize

_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus.

    `weights` maps sources to weights; unlisted sources get zero. A sequence is assigned to the sources round-robin, in
    code-point order with null last. The mix has `scale` times the corpus's word count. Each source is capped at
    `max_epochs` epochs, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.scale, self.max_epochs)
        ):
            raise ValueError(
                "a mixture needs weights, and no negative or infinite numbers"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    Columns are ``doc_id``, ``source``, the document's ``size`` in words, its source's ``source_size`` and ``target``,
    ``taken`` (words sampled across all epochs) and ``offset`` (words preceding it in its source's random order).
    """
    plan = _build_plan(docs, mixture)
    sampled_words = F.col("epochs") * F.col("size") + _prorate_ties(
        F.col("size"), F.col("tie_taken"), F.col("tie_size")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "origin.source",
        "offset",
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, epoch_column: str | None = None
) -> DataFrame:
    """Return the mixed corpus: each row once per epoch that samples it, with all its columns.

    For the document at a cutoff, ``text`` is truncated and ``n_chars``, if present, is updated. `epoch_column` adds or
    replaces a column holding the zero-based epoch. Only one cutoff row per source is joined to the texts.
    """
    last_sampled = F.max(
        F.when(F.col("tie_taken") > 0, F.struct("key", "tie_taken", "tie_size"))
    )
    cutoffs = (
        _build_plan(docs, mixture)
        .groupBy("origin", "epochs")
        .agg(last_sampled.alias("last"))
    )
    df, cutoff = with_lookup_entry(
        docs, F.struct("source"), cutoffs, spread_by="doc_id"
    )
    key = _random_key(mixture)
    text = F.col("text")
    epoch_col = unique_column_name(df, "epoch")
    at_cutoff = key == cutoff.last.key
    word_limit = _prorate_ties(
        word_count(text), cutoff.last.tie_taken, cutoff.last.tie_size
    )
    in_last_epoch = F.when(at_cutoff, word_limit > 0).otherwise(
        F.coalesce(key < cutoff.last.key, F.lit(False))
    )
    num_copies = F.when(text.rlike(r"\S"), cutoff.epochs + in_last_epoch.cast("long"))
    df = df.withColumn(
        epoch_col,
        F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
    )
    is_truncated = (F.col(epoch_col) == cutoff.epochs) & at_cutoff
    truncated_text = first_words(text, word_limit)
    output_columns = {name: column(name) for name in docs.columns}
    output_columns["text"] = F.when(is_truncated, truncated_text).otherwise(text)
    if "n_chars" in output_columns:
        output_columns["n_chars"] = F.when(
            is_truncated, F.length(truncated_text)
        ).otherwise(F.col("n_chars"))
    if epoch_column:
        output_columns[epoch_column] = F.col(epoch_col)
    return df.select(*(expr.alias(name) for name, expr in output_columns.items()))


def _random_key(mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), "doc_id", "text")


def _prorate_ties(size: Column, tie_taken: Column, tie_size: Column) -> Column:
    prorated = F.call_function("div", size.cast("decimal(18, 0)") * tie_taken, tie_size)
    return (
        F.when(tie_taken == 0, 0).when(tie_taken == tie_size, size).otherwise(prorated)
    )


def _build_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute word offsets with a two-level prefix sum: across a source's key ranges, then within each range.

    Hashes are uniform, so their leading bits split even the largest source into equal ranges without sampling.
    """
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    ).bit_length()
    doc_sizes = docs.select(
        "doc_id",
        F.struct("source").alias("origin"),
        word_count(F.col("text")).alias("size"),
        _random_key(mixture).alias("key"),
    )
    partition_key = F.struct(
        "origin", F.shiftright("key", 64 - range_bits).alias("range")
    )
    doc_sizes = materialize(doc_sizes).withColumn("part", partition_key)
    range_sizes = checkpoint(
        doc_sizes.groupBy("origin", "part").agg(F.sum("size").alias("size"))
    )
    targets = _compute_targets(
        range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), mixture
    )
    start = F.sum("size").over(
        Window.partitionBy("origin").orderBy("part.range")
    ) - F.col("size")
    range_offsets = join_lookup(
        range_sizes.select("origin", "part", start.alias("start")), targets, "origin"
    ).drop("origin")
    range_window = Window.partitionBy("part").orderBy("key")
    return (
        doc_sizes.withColumn(
            "tie_size",
            F.sum("size").over(
                range_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
        )
        .withColumn("offset", F.sum("size").over(range_window) - F.col("tie_size"))
        .join(range_offsets, "part")
        .withColumn("offset", F.col("start") + F.col("offset"))
        .withColumn(
            "tie_taken",
            F.greatest(F.lit(0), F.least("tie_size", F.col("rest") - F.col("offset"))),
        )
    )


def _compute_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a remainder, ``rest``.

    Uses water-filling: words per unit of weight increase until uncapped sources cover the shortfall of capped ones.
    """
    sources = checkpoint(_assign_weights(sources, mixture.weights))
    weight = F.col("weight")
    max_words = F.col("source_size") * float(mixture.max_epochs)
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = max_words < weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("stopped"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.stopped <= num_capped or not totals.open_weight:
            break
        words_per_weight = (
            mixture.scale * totals.size - totals.given
        ) / totals.open_weight
        num_capped = totals.stopped
    return sources.withColumn(
        "target", F.least(max_words, weight * words_per_weight)
    ).selectExpr(
        "origin",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        rows = [((name,), float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "origin struct<source: string>, weight double"
        )
        return sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return with_global_index(sources, [source.asc_nulls_last()], "rank").withColumn(
        "weight", round_robin_weight
    )
