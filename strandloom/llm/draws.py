"""Deterministic random numbers derived from a key, so reruns and task retries get the same values.

Draws for different ``purpose`` names are independent, even with the same seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52


def exponential(key: str, purpose: str, seed: int) -> Column:
    """Draw a positive, finite sample from the exponential distribution with mean 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{purpose} {seed}"), key), 64 - _BITS)
    return -F.log((bits + 0.5) / 2.0**_BITS)


def gumbel(key: str, purpose: str, seed: int) -> Column:
    """Draw a sample from the standard Gumbel distribution."""
    return -F.log(exponential(key, purpose, seed))
