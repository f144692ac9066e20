"""Seeded random columns that do not depend on row order, partitioning or retries.

Spark's ``rand`` depends on a row's position within its partition. Here each draw is a hash of the seed,
the draw's name and the row key, so the same row gets the same value on any cluster.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    exp,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from quadrille.functions.numeric import count_below


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Distinct values of a single integer key never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


class RandomColumns:
    """Random columns for rows identified by ``keys``. Draws with different names are independent."""

    def __init__(self, seed: int, *keys: str):
        self._seed = seed
        self._keys = keys

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (
            shiftrightunsigned(seeded_hash(self._seed, name, *self._keys), 12) + 0.5
        ) * 2.0**-52

    def uniform(self, name: str, low: float, high: float) -> Column:
        return low + (high - low) * self.unit(name)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly between ``low`` and ``high``, inclusive."""
        return low + pmod(
            seeded_hash(self._seed, name, *self._keys), lit(high - low + 1)
        )

    def bernoulli(self, name: str, probability: Column | float) -> Column:
        return (self.unit(name) < probability).cast("long")

    def normal(self, name: str, mean: Column | float, stddev: Column | float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(self.exponential(f"{name}.radius", 2))
        return radius * cos(self.unit(f"{name}.angle") * (2 * math.pi)) * stddev + mean

    def log_normal(
        self, name: str, mean: Column | float, stddev: Column | float
    ) -> Column:
        return exp(self.normal(name, mean, stddev))

    def exponential(self, name: str, mean: Column | float) -> Column:
        return log(self.unit(name)) * -mean

    def gamma(self, name: str, shape: int, scale: float) -> Column:
        """Sample from a gamma distribution with integer ``shape`` as a sum of exponentials."""
        return sum(self.exponential(f"{name}.{i}", scale) for i in range(shape))

    def beta(self, name: str, a: float, b: int) -> Column:
        """Sample Beta(a, b) for integer ``b`` as a product of Beta(a + i, 1) draws, each a root of a uniform draw."""
        return math.prod(F.pow(self.unit(f"{name}.{i}"), 1 / (a + i)) for i in range(b))

    def poisson(self, name: str, mean: float, most: int) -> Column:
        """Sample from a Poisson distribution, capping the result at ``most``."""
        pmf = {k: math.exp(-mean) * mean**k / math.factorial(k) for k in range(most)}
        return self.choice(name, {**pmf, most: max(0.0, 1 - sum(pmf.values()))}).cast(
            "long"
        )

    def choice(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        *cumulative_weights, total = accumulate(weights.values())
        return get(
            lit(list(weights)), count_below(cumulative_weights, self.unit(name) * total)
        )
