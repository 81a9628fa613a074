"""Scale a log up to an exact row count with an exact percentage of duplicates."""

import logging
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.draws import DEFAULT_SEED, seeded_hash, one_in, sample_geometric
from logweir.functions.text import fingerprint
from logweir.mock.shifting import (
    METHODS,
    rewritten_line,
    select_shiftable_lines,
    shifted_columns,
)
from logweir.operators.sampling import lowest_n_condition
from logweir.session import run_concurrently
from logweir.sources.files import PARQUET_OPTIONS
from logweir.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each generation shifts 1 in N of the existing lines. Logs with N or fewer lines are not grown.
SHIFT_ONE_IN = 10
LINES_PER_TASK = 500_000

_GENERATIONS_PER_BLOCK = 1024
_HISTOGRAM_BINS = 4096


def replace_with_duplicates(
    lines: DataFrame, percentage: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deduplicate the lines, then replace an exact percentage of them with duplicates of the others."""
    _check_percentage(percentage)
    distinct_lines = _materialize_with_sample_keys(
        lines.select("line").filter(F.col("line").isNotNull()).distinct(), seed
    )
    return _with_duplicates(distinct_lines, distinct_lines.count(), percentage)


def grow_log(
    lines: DataFrame,
    target: int | None = None,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grow the distinct usable lines to `target` rows, which defaults to twice their count.

    Each generation samples a tenth of the existing lines, shifts them by one step and adds any that are new, until
    the count exceeds the target. ``origin_line_id`` and ``shifts`` record each line's lineage. The cost is
    proportional to the target, however small the input sample.
    """
    _check_percentage(percentage)
    originals = select_shiftable_lines(
        with_line_hash(lines)
        .groupBy("family", "line")
        .agg(F.min("line_id").alias("origin_line_id"))
    )
    growth_factor = (
        2 if target is None else target / max(originals.count(), SHIFT_ONE_IN)
    )
    while True:
        generations = _estimate_generations(1.05 * growth_factor)
        num_partitions = max(
            (target or 0) // LINES_PER_TASK,
            lines.sparkSession.sparkContext.defaultParallelism,
        )
        candidates = _materialize_with_sample_keys(
            _generate_lines(originals, generations, num_partitions, seed), seed
        )
        bin_width = -(-generations // _HISTOGRAM_BINS)
        histogram = _count_lines_by_generation(candidates, bin_width)
        usable_count = histogram.get(0, 0)
        candidate_count = sum(histogram.values())
        if usable_count <= SHIFT_ONE_IN:
            log.warning("%d distinct usable lines are too few to grow", usable_count)
            return _with_duplicates(candidates.drop("generation"), 0, percentage)
        target_count = 2 * usable_count if target is None else target
        log.info(
            "%d of %d lines after %d generations",
            candidate_count,
            target_count,
            generations,
        )
        if candidate_count > target_count:
            last_generation = _find_generation_exceeding(
                target_count, candidates, histogram, bin_width
            )
            return _with_duplicates(
                candidates.filter(F.col("generation") <= last_generation).drop(
                    "generation"
                ),
                target_count,
                percentage,
            )
        growth_factor *= max(target_count / candidate_count, 1.25)


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Add ``family``, a hash of the line used for sampling. Input that already has it keeps its partitioning."""
    return (
        lines
        if "family" in lines.columns
        else lines.withColumn("family", fingerprint(F.col("line")))
    )


def _estimate_generations(growth_factor: float) -> int:
    """Estimate the number of generations needed for one line to grow into `growth_factor` lines."""
    miss_probability = 1 - 1 / (SHIFT_ONE_IN * len(METHODS))

    def expected_growth(generations: int) -> float:
        extra_per_method = generations - (1 - miss_probability**generations) / (
            1 - miss_probability
        )
        return 1 + (generations + (len(METHODS) - 1) * extra_per_method) / SHIFT_ONE_IN

    return bisect_left(
        range(math.ceil(growth_factor * SHIFT_ONE_IN) + 1),
        growth_factor,
        lo=1,
        key=expected_growth,
    )


def _count_lines_by_generation(candidates: DataFrame, bin_width: int) -> dict[int, int]:
    """Count lines per bin of `bin_width` generations, keyed and sorted by upper bound. Generation 0 has its own bin."""
    return dict(
        sorted(
            candidates.groupBy(F.ceil(F.col("generation") / bin_width) * bin_width)
            .count()
            .collect()
        )
    )


def _find_generation_exceeding(
    target_count: int, candidates: DataFrame, histogram: dict[int, int], bin_width: int
) -> int:
    """Return the first generation at which the cumulative line count exceeds `target_count`."""
    for bin_end, count in histogram.items():
        if count > target_count:
            break
        target_count -= count
    if bin_width == 1:
        return bin_end
    bin_lines = candidates.filter(
        F.col("generation").between(bin_end - bin_width + 1, bin_end)
    )
    return _find_generation_exceeding(
        target_count, bin_lines, _count_lines_by_generation(bin_lines, 1), 1
    )


def _generate_lines(
    originals: DataFrame, generations: int, num_partitions: int, seed: int
) -> DataFrame:
    """Return the distinct lines after the given number of generations, each with the ``generation`` it first appeared in.

    Each step is first reached by one method. The other two follow when the preceding line is sampled with that method.
    """
    shifts = F.col("shifts")
    method_no = F.col("method_no")
    is_first_method = method_no == F.pmod(
        seeded_hash(seed, "first method", "family", shifts), F.lit(len(METHODS))
    )
    delay = sample_geometric(
        SHIFT_ONE_IN * len(METHODS),
        seeded_hash(seed, "wait", "family", shifts, method_no),
    )
    variants = (
        _simulate_shifts(originals, generations, num_partitions, seed)
        .select("*", F.posexplode(F.lit(METHODS)).alias("method_no", "method"))
        .withColumn(
            "generation",
            F.col("reached") + F.when(is_first_method, 0).when(shifts > 0, delay),
        )
        .filter(F.col("generation") <= generations)
    )
    line = F.when(F.col("shifts") == 0, F.col("line")).otherwise(
        rewritten_line(**shifted_columns())
    )
    # Deduplicate lines by keeping the earliest generation, with a hash as a deterministic tiebreaker.
    tie_break = F.shiftrightunsigned(F.xxhash64("origin_line_id", "shifts"), 32)
    sort_key = F.shiftleft(F.col("generation").cast("bigint"), 32) + tie_break
    return variants.groupBy(line.alias("line")).agg(
        *(
            F.min_by(name, sort_key).alias(name)
            for name in ("origin_line_id", "shifts", "generation")
        )
    )


def _simulate_shifts(
    originals: DataFrame, generations: int, num_partitions: int, seed: int
) -> DataFrame:
    """Return one row per line and number of ``shifts``, with the generation in which that number is ``reached``.

    Generations are not simulated sequentially. A family's most-shifted line is sampled with the same probability in
    every generation, so its shift count is a running count of selections. Blocks of generations are sampled in
    parallel, and only their counts carry over to later blocks.
    """

    def sample_generations(block_start: Column) -> Column:
        block = F.sequence(
            block_start,
            F.least(block_start + _GENERATIONS_PER_BLOCK - 1, F.lit(generations)),
        )
        return F.filter(
            block,
            lambda n: (n == 0)
            | one_in(SHIFT_ONE_IN, seeded_hash(seed, "pick", "family", n)),
        )

    block_start = F.col("first_generation")
    block_starts = F.sequence(
        F.lit(0), F.lit(generations), F.lit(_GENERATIONS_PER_BLOCK)
    )
    blocks = originals.withColumns(
        {"first_generation": F.explode(block_starts), "before": F.lit(0)}
    )
    if generations >= _GENERATIONS_PER_BLOCK:
        block_counts = blocks.repartition(
            num_partitions, "family", block_start
        ).withColumn("picks", F.size(sample_generations(block_start)))
        running_total = F.sum("picks").over(
            Window.partitionBy("family").orderBy(block_start)
        )
        blocks = block_counts.withColumn(
            "before", (running_total - F.col("picks")).cast("int")
        )
    if generations > 2 * SHIFT_ONE_IN:
        # Spark sizes partitions by input, so a small sample would otherwise run in one task however much it grows.
        blocks = blocks.repartition(num_partitions, "family", block_start)
    steps = blocks.select(
        "*", F.posexplode(sample_generations(block_start)).alias("place", "reached")
    )
    return steps.withColumn("shifts", F.col("before") + F.col("place"))


def _materialize_with_sample_keys(distinct_lines: DataFrame, seed: int) -> DataFrame:
    """Materialize the lines with a precomputed sample key, ``lot``, so sampling rarely needs to read their text."""
    return materialize(
        distinct_lines.withColumn("lot", seeded_hash(seed, "keep", "line")),
        **PARQUET_OPTIONS,
    )


def _with_duplicates(
    candidates: DataFrame, total_count: int, percentage: int
) -> DataFrame:
    """Return exactly `total_count` rows, of which `percentage` percent, rounded down, are second copies of a line.

    ``copy_no`` is 1 for a sampled line and 2 for its duplicate. The lines with the lowest sample keys are the ones
    duplicated, so they are always a subset of the sampled lines.
    """
    duplicate_count = total_count * percentage // 100
    is_sampled, is_duplicated = run_concurrently(
        candidates.sparkSession,
        lambda: lowest_n_condition(
            candidates, total_count - duplicate_count, F.col("lot"), ["line"]
        ),
        lambda: lowest_n_condition(candidates, duplicate_count, F.col("lot"), ["line"]),
    )
    copy_numbers = F.when(is_duplicated, F.lit([1, 2])).otherwise(F.lit([1]))
    return (
        candidates.filter(is_sampled)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("lot")
    )


def _check_percentage(percentage: int) -> None:
    if not 0 <= percentage <= 50:
        raise ValueError(
            "a line is repeated at most once, so the duplicate percentage must be from 0 to 50"
        )
