"""Deterministic sampling based on a hash of each row's key.

A row gets the same value regardless of partitioning or task retries, which `rand` and
`randomSplit` do not guarantee.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

SEED = 42
HOLDOUT_PERCENT = 20

# A Poisson variable with mean 1 exceeds this with probability below 1e-15.
_MAX_POISSON_COUNT = 17


def uniform(*key_columns: Column | str, seed: int = SEED) -> Column:
    """Return a uniform pseudorandom value in [0, 1), independent across keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) * 2.0**-53


def is_holdout(
    *key_columns: Column | str, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> Column:
    """Check whether the key is in the holdout set, a pseudorandom `percent` of all keys."""
    return uniform(*key_columns, seed=seed) < percent / 100


def md5_slot(text: Column) -> Column:
    """Return a hash bucket from 0 to 99, reproducible in any system with MD5. Null is treated as an empty string."""
    digest = md5(coalesce(text, lit("")).cast("binary"))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def uniform_to_poisson(sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count with mean 1, using inverse transform sampling."""
    cdf = math.exp(-1)
    count = when(sample < cdf, 0)
    for k in range(1, _MAX_POISSON_COUNT):
        cdf += math.exp(-1) / math.factorial(k)
        count = count.when(sample < cdf, k)
    return count.otherwise(_MAX_POISSON_COUNT)
