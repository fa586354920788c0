"""Bloom filters as tables, built and probed with Spark SQL expressions only.

A filter is a table of blocks ``(group..., block, bits)`` of 512 bits each. One
hash of a key picks its block, ``k`` others pick bits inside it. Building
explodes each key into its bits and combines them by a partially aggregated
``bit_or``; probing is one semi-join on the block, which tests all bits of a key
at once however large the filter is. Keys fill blocks unevenly, so a filter
gets a fifth more bits than one without blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.runtime import cut_lineage

WORD_BITS = 64
BLOCK_BITS = 512
BLOCK_SLACK = 1.2


def bloom_size(expected_keys: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` and hash count ``k`` for ``expected_keys`` at false-positive rate ``fpp``."""
    n = max(1, int(expected_keys))
    m = max(WORD_BITS, math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)))
    k = max(1, round(m / n * math.log(2)))
    return m, k


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int
    n_hashes: int
    group_cols: tuple[str, ...] = ()


def _place(keys: Sequence[Column], i: int, n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(i), *keys), F.lit(n)).cast("int")


def _keys(df: DataFrame, key_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in key_cols]


def _places(df: DataFrame, keys: list[Column], n_blocks: int, n_hashes: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """The block and the places in it of every key, one row each; none for NULL keys."""
    for c in keys:
        df = df.where(c.isNotNull())
    places = F.explode(F.array(*[_place(keys, i, BLOCK_BITS) for i in range(n_hashes)]))
    return df.select(*group_cols, _place(keys, n_hashes, n_blocks).alias("block"), places.alias("__place"))


def _as_blocks(places: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    bit = F.expr(f"shiftleft(1L, __place % {WORD_BITS})")
    word = F.floor(F.col("__place") / WORD_BITS)
    words = [F.coalesce(F.bit_or(F.when(word == i, bit)), F.lit(0).cast("bigint")) for i in range(BLOCK_BITS // WORD_BITS)]
    return places.groupBy(*group_cols, "block").agg(F.array(*words).alias("bits"))


def build_bloom(
    keys_df: DataFrame,
    key_cols: Sequence[str | Column],
    expected_keys: int,
    fpp: float,
    group_cols: Sequence[str] = (),
) -> BloomFilter:
    """Build one filter per group of ``keys_df`` (one overall without ``group_cols``).

    Rows with a NULL key are left out: xxhash64 skips NULLs, so they would
    otherwise set bits for an unrelated key.
    """
    m, k = bloom_size(expected_keys, fpp)
    keys = _keys(keys_df, key_cols)
    n_blocks = math.ceil(m * BLOCK_SLACK / BLOCK_BITS)
    blocks = _as_blocks(_places(keys_df, keys, n_blocks, k, group_cols), group_cols)
    # Written once to the shared folder: every probe reads the same blocks
    # instead of rebuilding them from the key table.
    return BloomFilter(cut_lineage(blocks), n_blocks, k, tuple(group_cols))


def bloom_probe(df: DataFrame, bloom: BloomFilter, key_cols: Sequence[str | Column]) -> DataFrame:
    """Rows of ``df`` whose key the filter may contain: no false negatives.

    ``df`` must carry the filter's group columns under the same names.  Rows
    with a NULL key are never accepted.
    """
    keys = _keys(df, key_cols)
    out = df
    for c in keys:
        out = out.where(c.isNotNull())
    out = out.withColumn("__block", _place(keys, bloom.n_hashes, bloom.n_blocks))
    out = out.withColumn("__places", F.array(*[_place(keys, i, BLOCK_BITS) for i in range(bloom.n_hashes)]))
    cond = [F.col("__block") == F.col("__bloom.block")]
    cond += [out[g] == F.col(f"__bloom.{g}") for g in bloom.group_cols]
    cond += [
        F.expr(f"getbit(__bloom.bits[CAST(__places[{i}] DIV {WORD_BITS} AS INT)], __places[{i}] % {WORD_BITS}) = 1")
        for i in range(bloom.n_hashes)
    ]
    return out.join(bloom.blocks.alias("__bloom"), cond, "left_semi").drop("__block", "__places")


@dataclass(frozen=True)
class RemovableKeys:
    """A Bloom filter that can drop keys again: it counts how often each bit was set.

    ``counts`` has one row (block, __place, n) for each bit in use. Only keys added before may be removed,
    each as often as it was added at most; then keys that remain are always found. Filters of equal size
    merge into that of all their keys, so batches can be counted apart.
    """

    counts: DataFrame
    n_blocks: int
    n_hashes: int

    def _with(self, more: DataFrame) -> RemovableKeys:
        """``more`` is counted before it is sent on, so frequent bits cost one row per task."""
        counts = self.counts.unionByName(more).groupBy("block", "__place").agg(F.sum("n").alias("n")).where("n != 0")
        return RemovableKeys(cut_lineage(counts), self.n_blocks, self.n_hashes)

    def _changed(self, df: DataFrame, key_cols: Sequence[str | Column], step: int) -> RemovableKeys:
        places = _places(df, _keys(df, key_cols), self.n_blocks, self.n_hashes)
        return self._with(places.groupBy("block", "__place").agg((F.count(F.lit(1)) * step).alias("n")))

    def added(self, df: DataFrame, key_cols: Sequence[str | Column]) -> RemovableKeys:
        return self._changed(df, key_cols, 1)

    def removed(self, df: DataFrame, key_cols: Sequence[str | Column]) -> RemovableKeys:
        return self._changed(df, key_cols, -1)

    def merged(self, other: RemovableKeys) -> RemovableKeys:
        if (self.n_blocks, self.n_hashes) != (other.n_blocks, other.n_hashes):
            raise ValueError("filters of different sizes can't be merged")
        return self._with(other.counts)

    def as_bloom(self) -> BloomFilter:
        """The filter of the keys held now, to probe with ``bloom_probe``."""
        return BloomFilter(cut_lineage(_as_blocks(self.counts.where("n > 0"))), self.n_blocks, self.n_hashes)


def removable_keys(spark: SparkSession, expected_keys: int, fpp: float) -> RemovableKeys:
    """An empty filter for ``expected_keys`` at false-positive rate ``fpp``."""
    m, k = bloom_size(expected_keys, fpp)
    none = spark.createDataFrame([], "block int, __place int, n long")
    return RemovableKeys(none, math.ceil(m * BLOCK_SLACK / BLOCK_BITS), k)
