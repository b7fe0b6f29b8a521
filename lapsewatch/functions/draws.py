"""Deterministic pseudo-random values keyed by member id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def member_uniform_hash(salt: str, seed: int) -> Column:
    """Hash each member id to a uniformly distributed value in [0, 1).

    Unlike `rand()`, the result is stable across reordering, repartitioning and task retries.
    Different salts produce independent values.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), "msno"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
