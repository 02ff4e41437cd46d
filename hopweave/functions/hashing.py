"""Deterministic pseudo-random values derived from row keys, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Prime multiplier for hash bucketing.
BUCKET_MULTIPLIER = 1125899906842597


def hash_bucket(node_id: Column, bucket_count: Column | int) -> Column:
    """Return ``(id * BUCKET_MULTIPLIER) mod bucket_count``, reducing first to avoid overflow."""
    modulus = F.lit(bucket_count).cast("bigint")
    return F.pmod(
        F.pmod(node_id, modulus) * F.pmod(F.lit(BUCKET_MULTIPLIER), modulus), modulus
    )


def portable_uniform(seed: int, *keys: str) -> Column:
    """Return a uniform value in [0, 1) from the MD5 of ``seed:key:...``, portable across engines."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32


def fast_uniform(seed: int, *keys: str) -> Column:
    """Return a uniform value in [0, 1), cheap enough to compute for every row of a large table."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2**53
