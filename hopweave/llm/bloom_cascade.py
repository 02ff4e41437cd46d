"""Bloom filter cascade for exact membership tests within a known universe, as a column expression.

The first level holds the listed keys. Each subsequent level holds the false positives of the
previous one, alternating between unlisted and listed keys until none remain (Larisch et al.,
CRLite, 2017). Its size is linear in the number of listed keys and logarithmic in the universe size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.storage import materialize

# The false positive rate of the levels after the first.
INNER_ERROR_RATE = 1 / 32

# Each level is embedded in the query plan and sent to every task, so cap it at 32 MB.
MAX_LEVEL_BITS = 2**28


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, with ``probes`` hash functions per key."""

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, count: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column of a DataFrame with ``count`` rows."""
        probes = math.ceil(-math.log2(error_rate))
        words = [0] * math.ceil(count * probes / math.log(2) / 64)
        if 64 * len(words) > MAX_LEVEL_BITS:
            raise ConfigurationError(
                f"{count} keys are too many for one cascade; split the list"
            )
        key_probes = keys.withColumn(
            "probe", F.explode(F.sequence(F.lit(1), F.lit(probes)))
        )
        word, bit = _probe_position(F.col("key"), F.col("probe"), seed, len(words))
        bits = key_probes.select(word.alias("word"), bit.alias("bit"))
        bitmasks = (
            bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)"))).toArrow()
        )
        for word_index, bitmask in zip(*bitmasks.to_pydict().values(), strict=True):
            words[word_index] = bitmask
        return cls(tuple(words), probes, seed)

    def might_contain(self, key: Column) -> Column:
        # Spark constant-folds this into one array literal. A Python list would be sent to the JVM
        # element by element.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            word, bit = _probe_position(key, probe, self.seed, len(self.words))
            return F.bit_get(words[word], bit) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between listed and unlisted keys."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that is exact for every ``key`` in either DataFrame.

        Duplicate and null keys are allowed.
        """
        level_keys = materialize(listed.select("key").dropna().distinct())
        count = level_keys.count()
        if not count:
            return cls(())
        universe = universe.select("key").dropna()
        # The estimate only sizes the first level, targeting about as many false positives as keys.
        (universe_size,) = universe.agg(F.approx_count_distinct("key")).first()
        error_rate = min(INNER_ERROR_RATE, count / max(universe_size, 1))

        levels = [BloomFilter.build(level_keys, count, error_rate, seed=0)]
        positives = universe.filter(levels[0].might_contain(F.col("key"))).distinct()
        false_positives = materialize(positives.join(level_keys, "key", "left_anti"))
        while count := false_positives.count():
            levels.append(
                BloomFilter.build(
                    false_positives, count, INNER_ERROR_RATE, seed=len(levels)
                )
            )
            positives = level_keys.filter(levels[-1].might_contain(F.col("key")))
            level_keys = false_positives
            false_positives = materialize(positives)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is listed. Null keys evaluate to false."""
        is_listed = F.lit(False)
        for level in reversed(self.levels):
            is_listed = level.might_contain(key) & ~is_listed
        return F.isnotnull(key) & is_listed


def _probe_position(
    key: Column, probe: Column, seed: int, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset for one probe of a key."""
    hashed = F.xxhash64(F.lit(seed), probe, key)
    word = F.shiftrightunsigned(hashed, 6) % num_words
    return word.cast("int"), hashed.bitwiseAND(63).cast("int")
