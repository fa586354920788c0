"""Pairs of keys that differ by one typing error, found without comparing all pairs.

Two texts are one edit apart if they are equal once one character is left out:
of both at the same place (a replaced character), or of one of them (an added or
a missing one). So every key is filed under the hashes of its variants with one
character less, and pairs that meet there are compared exactly. Variants are
hashed from sums over the key and never built, which keeps very long keys cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE = 0x9E3779B97F4A7C15
# Where a key with a character more or less is filed; replaced characters go by their place.
LONGER, SHORTER = -1, -2


@F.arrow_udf(T.ArrayType(T.LongType()))
def variant_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hash of a text, then that of the text without its first character, without its second, and so on."""
    back = np.uint64(pow(BASE, -1, 2**64))
    for batch in batches:
        found = []
        for text in batch.to_pylist():
            letters = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
            powers = np.cumprod(np.full(len(letters), BASE, np.uint64))
            sums = np.append(np.uint64(0), np.cumsum(letters * powers))
            without = sums[:-1] + (sums[-1] - sums[1:]) * back
            found.append(np.append(sums[-1], without).view(np.int64))
        yield pa.array(found, pa.list_(pa.int64()))


def filed(keys: DataFrame, name: str, whole: int, less: int) -> DataFrame:
    """(place, hash, name): where a key meets others; ``name`` is its 64-bit hash."""
    variants = keys.select(F.xxhash64("key").alias(name), F.posexplode(variant_hashes("key")).alias("at", "hash"))
    places: Column = F.when(F.col("at") == 0, F.array(F.lit(whole))).otherwise(F.array("at", F.lit(less)))
    return variants.select(name, "hash", F.explode(places).alias("place"))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_key, right_key) of the distinct ``key`` values that one inserted, deleted or replaced character tells apart."""
    met = filed(left, "left_hash", SHORTER, LONGER).join(filed(right, "right_hash", LONGER, SHORTER), ["place", "hash"])
    met = met.select("left_hash", "right_hash").distinct()
    pairs = met.join(left.select(F.xxhash64("key").alias("left_hash"), F.col("key").alias("left_key")), "left_hash")
    pairs = pairs.join(right.select(F.xxhash64("key").alias("right_hash"), F.col("key").alias("right_key")), "right_hash")
    return pairs.where(F.levenshtein("left_key", "right_key", 1) == 1).select("left_key", "right_key")
