"""Deterministic pseudorandom values derived from a hash of a row's key and a seed.

``rand(seed)`` depends on partitioning and row order, so a rerun or a retried task could assign a
participant a different value. These values depend only on the key and the seed. They are not
cryptographically secure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Take few enough digits from each 64-bit hash that modulo bias is negligible.
_DIGITS_PER_DRAW = 15


def seeded_hash(key: str, seed: int, purpose: str) -> Column:
    """Return a uniform 64-bit hash. Different purposes give independent values for one seed."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def random_integer(key: str, seed: int, low: int, high: int) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return (
        low + F.pmod(seeded_hash(key, seed, "integer"), F.lit(high - low + 1))
    ).cast("int")


def pad_with_random_digits(key: str, seed: int, width: int) -> Column:
    """Right-pad the key with random digits to ``width``. Longer keys are not truncated."""
    draws = [
        F.pmod(
            seeded_hash(key, seed, f"digits from {start}"), F.lit(10**_DIGITS_PER_DRAW)
        )
        for start in range(0, width, _DIGITS_PER_DRAW)
    ]
    digits = F.concat(
        *[F.lpad(draw.cast("string"), _DIGITS_PER_DRAW, "0") for draw in draws]
    )
    key_str = F.col(key).cast("string")
    return F.concat(key_str, F.left(digits, width - F.length(key_str)))
