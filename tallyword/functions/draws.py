"""Deterministic pseudorandom values.

Each value is a hash of a seed, a salt and the row's key. Unlike `rand`, it does not depend on row order, partitioning
or other rows, so a retried task produces the same values. Values generated with different salts are independent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyword.functions.columns import ColumnOrName

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator for rows identified by `keys`."""

    keys: Sequence[ColumnOrName]
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer. `xxhash64` skips nulls, so each key's null flag is hashed as well."""
        return xxhash64(
            lit(self.seed), lit(salt), *self.keys, *(isnull(key) for key in self.keys)
        )

    def fraction(self, salt: str) -> Column:
        """Return a random double in [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 11) / float(2**53)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        if high < low:
            raise ValueError(f"the range {low} to {high} is empty")
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def amount(self, salt: str, low: Decimal, high: Decimal) -> Column:
        """Return a random amount with two decimal places between `low` and `high`, inclusive."""
        cents = self.integer(salt, int(low * 100), int(high * 100))
        return (cents * lit(Decimal("0.01"))).cast("decimal(10,2)")

    def choice(self, salt: str, weights: Mapping[object, float]) -> Column:
        """Sample a key of `weights`, which maps each option to its probability."""
        if min(weights.values()) < 0 or not math.isclose(sum(weights.values()), 1):
            raise ValueError("chances must not be negative and must add up to 1")
        sample = self.fraction(salt)
        *options, last_option = weights
        branches = [
            when(sample < threshold, value)
            for value, threshold in zip(options, accumulate(weights.values()))
        ]
        return coalesce(*branches, lit(last_option))
