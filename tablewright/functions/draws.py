"""Deterministic pseudo-random values derived by hashing a row's key.

``rand(seed)`` depends on partitioning and row order, so a retried task can give a row a different value.
These values are reproducible across runs, regardless of partitioning. Random streams with different names
are independent of each other.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 42


def random_bits(key: Column | str, stream: str, seed: int = DEFAULT_SEED) -> Column:
    return xxhash64(lit(f"{stream}:{seed}"), key)


def uniform(key: Column | str, stream: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from the open interval (0, 1), so the result's logarithm is always finite."""
    return (shiftrightunsigned(random_bits(key, stream, seed), 12) + 0.5) / float(
        1 << 52
    )


def normal(key: Column | str, stream: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(key, f"{stream}/radius", seed)))
    return radius * cos(2 * math.pi * uniform(key, f"{stream}/angle", seed))


def add_gaussian_noise(
    value: Column,
    key: Column | str,
    stddev: float,
    stream: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    return value + stddev * normal(key, stream, seed)
