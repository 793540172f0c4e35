"""Deterministic, hash-based random numbers.

Each value is a hash of a seed, a salt and the row key. Unlike ``rand()``, it does not depend on
partitioning or row order, so a retried task produces the same values. Different salts give
independent values. The hash is MD5, so other systems can reproduce the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 42
RANDOM_BITS = 60


def random_bits(seed: int, salt: str, key_cols: Sequence[str]) -> Column:
    """Return a uniformly distributed integer of ``RANDOM_BITS`` bits."""
    digest = md5(concat_ws(":", lit(f"{seed}:{salt}"), *key_cols))
    return conv(substring(digest, 1, RANDOM_BITS // 4), 16, 10).cast("bigint")


def random_below(
    bound: Column | int, seed: int, salt: str, key_cols: Sequence[str]
) -> Column:
    """Return a uniformly distributed integer from 0 to ``bound - 1``."""
    return (random_bits(seed, salt, key_cols) % bound).cast("int")
