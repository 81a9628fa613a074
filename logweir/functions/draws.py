"""Deterministic, hash-based random sampling.

Each random value is a hash of the seed, a salt and the row key. Unlike ``rand()``, it is independent of
partitioning and row order, so a task retried after executor loss produces the same results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def one_in(n: int, hash_value: Column) -> Column:
    return F.pmod(hash_value, F.lit(n)) == 0


def pick(choices: Sequence[str], hash_value: Column) -> Column:
    """Select one of `choices` with uniform probability."""
    return F.get(
        F.lit(list(choices)), F.pmod(hash_value, F.lit(len(choices))).cast("int")
    )


def sample_geometric(n: int, hash_value: Column) -> Column:
    """Sample the number of trials up to and including the first success, with success probability ``1 / n``."""
    uniform = (F.shiftrightunsigned(hash_value, 11) + 1) / 2**53
    return (F.log(uniform) / math.log(1 - 1 / n)).cast("int") + 1
