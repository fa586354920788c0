"""A set of keys as a table of bits, to drop rows that have no partner before they are shuffled.

The table takes 8 MB at most, however many keys there are, so it can always be
broadcast. Every key sets the bit that its hash falls on; a row whose bit isn't
set has no partner. Some rows without one pass, the more the fuller the table is,
so a join must follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 2**26


def with_answer(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_perhaps``: false if the row's 64-bit ``_key`` is surely not among those of ``keys``."""
    place = F.pmod("_key", F.lit(BITS)) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("_page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
    )
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_page", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_page", "left")
    answer = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, answer.alias("_perhaps"))


def perhaps_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return with_answer(rows, keys).where("_perhaps").drop("_perhaps")


def surely_not_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return with_answer(rows, keys).where("not _perhaps").drop("_perhaps")
