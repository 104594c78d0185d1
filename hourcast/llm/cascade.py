"""A Bloom filter cascade: exact membership over a known set of keys, as a column expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hourcast.llm import tasks
from hourcast.workspace import Scratch

_LATER_LEVEL_FPP = 1 / 16


def _bit_positions(
    key: Column, depth: int, n_probes: int, n_words: int
) -> list[Column]:
    return [
        pmod(xxhash64(lit(depth), lit(probe), key), lit(64 * n_words))
        for probe in range(n_probes)
    ]


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    probes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, depth: int, fpp: float, max_bytes: int) -> _BloomLevel:
        n_probes = math.ceil(-math.log2(fpp))
        n_words = math.ceil(keys.count() * n_probes / math.log(2) / 64)
        if 8 * n_words > max_bytes:
            raise ValueError(
                f"the cascade needs {8 * n_words} more bytes; {max_bytes} are left"
            )
        positions = array(_bit_positions(col("key"), depth, n_probes, n_words))
        nonzero_words = (
            keys.select(explode(positions).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bits_by_word = dict(
            zip(nonzero_words["word"].to_pylist(), nonzero_words["bits"].to_pylist())
        )
        return cls(
            depth,
            n_probes,
            [bits_by_word.get(word_idx, 0) for word_idx in range(n_words)],
        )

    def may_hold(self, key: Column) -> Column:
        words = tasks.large_literal(self.words, "array<long>")
        positions = _bit_positions(key, self.depth, self.probes, len(self.words))

        def is_set(bit: Column) -> Column:
            word = get(words, shiftright(bit, 6).cast("int"))
            return getbit(word, bit.bitwiseAND(63).cast("int")) == 1

        # Short-circuit: the first probe rejects half the keys before the other hashes are computed.
        return is_set(positions[0]) & forall(array(positions[1:]), is_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filters where the first stores the members and each later one the previous false positives.

    Membership tests are exact only for the keys that the cascade was built over.
    """

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = 16 << 20
    ) -> BloomFilterCascade:
        """Build a cascade that separates the ``key`` values of ``members`` from the rest of ``universe``.

        Duplicate keys are allowed. The universe is counted and then filtered, never shuffled: the
        first level is sized to produce about as many false positives as there are members. Size
        scales with the member count, at about 50 bits per member for a universe a billion times
        larger. Raises ``ValueError`` if it would exceed ``max_bytes``.
        """
        levels: list[_BloomLevel] = []
        with Scratch(members.sparkSession) as scratch:
            included = scratch.keep(members.select("key").dropna().distinct())
            excluded = universe.select("key").dropna()
            while n_included := included.count():
                fpp = _LATER_LEVEL_FPP
                if not levels:
                    fpp = min(fpp, n_included / max(1, excluded.count()))
                remaining_bytes = max_bytes - cls(tuple(levels)).n_bytes
                levels.append(
                    _BloomLevel.of(included, len(levels), fpp, remaining_bytes)
                )
                false_positives = excluded.where(levels[-1].may_hold(col("key")))
                if len(levels) == 1:
                    false_positives = false_positives.distinct().subtract(included)
                included, excluded = scratch.keep(false_positives), included
        return cls(tuple(levels))

    @property
    def n_bytes(self) -> int:
        return sum(8 * len(level.words) for level in self.levels)

    def holds(self, key: Column) -> Column:
        """Test membership: the key must match the first level but not the cascade of later levels."""
        in_cascade = lit(False)
        for level in reversed(self.levels):
            in_cascade = level.may_hold(key) & ~in_cascade
        return key.isNotNull() & in_cascade
