"""Deterministic, hash-based random values that are independent of partitioning.

``sampleBy`` and ``randomSplit`` depend on row order within a partition, so a task retry or a
different file layout can change their results. Hashing the seed and the row key avoids this.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42

# Duplicates and corrections of a reading hash to the same value, so they never leak across
# splits or folds.
READING_KEY = ("city", "datetime")

_MANTISSA_BITS = 53


def uniform(salt: str, seed: int, key: Sequence[str | Column] = READING_KEY) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def weighted_choice(draw: Column, weights: Mapping[str | int, float]) -> Column:
    """Map a uniform draw to an option, with probability proportional to its weight."""
    total = sum(weights.values())
    if not total > 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative and must have a positive sum: {weights}"
        )
    *options, last = weights
    bounds = zip(options, accumulate(weights.values()))
    return coalesce(
        *(when(draw < end / total, option) for option, end in bounds), lit(last)
    )
