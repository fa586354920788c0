"""Equi-joins of keyed text lines with bag semantics, in five join types.

Inner and one-sided outer joins are Spark's own, which adaptive execution can
split when one key is hot. It can't split a full outer join, so that one is a
left outer join and the right lines without a partner; those are found against
the distinct keys of the other side, as are the lines of an anti join.

Lines of a key that makes very many pairs are few, so no split by size would
spread their pairs. They are packed into blocks, and each two blocks meet in a
tile of their own. Tiles go to as many tasks as their pairs need. A block's
lines fit into the dictionary of a columnar file, so that each is stored once
per file and its pairs only refer to it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.text import first_tab_field, java_trim
from tripflow.runtime import written

JOIN_TYPES = ("inner", "leftouter", "rightouter", "fullouter", "anti")
# Keys with at least so many pairs are joined in tiles.
MANY_PAIRS = 1_000_000
# A block has about so many lines or bytes at most. Parquet's dictionaries hold 1 MiB by default.
BLOCK_LINES = 1024
BLOCK_BYTES = 600_000
# Tiles with fewer pairs share a task.
TASK_PAIRS = 100_000
# A left line meets so many right lines at a time, as they are copied for each left line.
RUN_LINES = 64


def keyed(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``: the text before the first tab, exact bytes, or the whole line."""
    return lines.withColumn("key", first_tab_field(line))


def busy_keys(left: DataFrame, right: DataFrame, many_pairs: int = MANY_PAIRS) -> DataFrame:
    """Keys that make ``many_pairs`` pairs or more, with that number, the blocks on both sides and the number of their first tile.

    With M and N lines there are at most sqrt(M * N / many_pairs) of them.
    """
    sizes = []
    for side, lines in (("left", left), ("right", right)):
        n, size = F.count(F.lit(1)), F.sum(F.octet_length(f"{side}_line") + 4)
        blocks = F.ceil(F.greatest(n / BLOCK_LINES, size / BLOCK_BYTES)).alias(f"{side}_blocks")
        sizes.append(lines.groupBy("key").agg(n.cast("double").alias(f"n_{side}"), blocks))
    busy = sizes[0].join(sizes[1], "key").withColumn("pairs", F.col("n_left") * F.col("n_right")).where(F.col("pairs") >= many_pairs)
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    first_tile = F.coalesce(F.sum(F.col("left_blocks") * F.col("right_blocks")).over(before), F.lit(0)).alias("first_tile")
    return busy.select("key", "pairs", "left_blocks", "right_blocks", first_tile)


def _in_tiles(lines: DataFrame, busy: DataFrame, side: str, other: str) -> DataFrame:
    """Lines of busy keys as arrays, one for each block and each tile that the block is in."""
    # By chance, as exact copies of a line must not all fall into one block; with a fixed seed, so that a repeated task deals alike.
    dealt = lines.join(F.broadcast(busy), "key").withColumn(side, F.floor(F.rand(1) * F.col(f"{side}_blocks")))
    blocks = dealt.groupBy("key", side, "left_blocks", "right_blocks", "first_tile").agg(F.collect_list(f"{side}_line").alias(f"{side}_lines"))
    met = blocks.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_blocks") - 1)))
    return met.select("key", f"{side}_lines", (F.col("first_tile") + F.col("left") * F.col("right_blocks") + F.col("right")).alias("tile"))


def busy_pairs(left: DataFrame, right: DataFrame, busy: DataFrame) -> DataFrame:
    """All pairs of the lines of busy keys."""
    total = busy.agg(F.sum(F.col("left_blocks") * F.col("right_blocks")).alias("tiles"), F.sum("pairs").alias("pairs")).first()
    tasks = min(total.tiles, math.ceil(total.pairs / TASK_PAIRS))
    tiles = _in_tiles(left, busy, "left", "right").join(_in_tiles(right, busy, "right", "left").drop("key"), "tile")
    # By number, as tiles that meet in a task by chance would overfill its dictionary while other tasks have none.
    tiles = tiles.repartitionById(tasks, F.floor(F.col("tile") * tasks / total.tiles).cast("int"))
    starts = F.sequence(F.lit(1), F.size("right_lines"), F.lit(RUN_LINES))
    runs = F.transform(starts, lambda start: F.slice("right_lines", start, RUN_LINES))
    met = tiles.select("key", "left_lines", F.explode(runs).alias("right_lines"))
    met = met.select("key", F.explode("left_lines").alias("left_line"), "right_lines")
    return met.select("key", "left_line", F.explode("right_lines").alias("right_line"))


def join_keyed(left: DataFrame, right: DataFrame, how: str = "inner", many_pairs: int = MANY_PAIRS) -> DataFrame:
    """Join two ``(key, line)`` tables into ``(key, left_line, right_line)``.

    ``how`` is case-insensitive: inner, leftouter, rightouter, fullouter, or
    anti (lines of either side whose key has no partner on the other side).
    m left and n right lines on a key give m x n pairs; a missing side is NULL.
    Keys are counted first, unless the join is anti.
    """
    kind = how.lower()
    if kind not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {JOIN_TYPES}")
    lft = left.select("key", F.col("line").alias("left_line"))
    rgt = right.select("key", F.col("line").alias("right_line"))
    if kind != "anti":
        busy = written(busy_keys(lft, rgt, many_pairs), "busy-keys")
        if not busy.isEmpty():
            rest = [side.join(F.broadcast(busy.select("key")), "key", "left_anti") for side in (lft, rgt)]
            return _joined(*rest, kind).unionByName(busy_pairs(lft, rgt, busy))
    return _joined(lft, rgt, kind)


def _joined(lft: DataFrame, rgt: DataFrame, kind: str) -> DataFrame:
    if kind in ("inner", "leftouter", "rightouter"):
        return lft.join(rgt, "key", {"inner": "inner", "leftouter": "left", "rightouter": "right"}[kind])
    only_right = rgt.join(lft.select("key").distinct(), "key", "left_anti")
    only_right = only_right.select("key", F.lit(None).cast("string").alias("left_line"), "right_line")
    if kind == "fullouter":
        return lft.join(rgt, "key", "left").unionByName(only_right)
    only_left = lft.join(rgt.select("key").distinct(), "key", "left_anti")
    return only_left.withColumn("right_line", F.lit(None).cast("string")).unionByName(only_right)


def key_faults(lines: DataFrame, side: str) -> DataFrame:
    """Lines whose key is empty, missing or padded, with the first reason (a report; joins keep exact keys)."""
    key = first_tab_field("line")
    reason = (
        F.when(F.col("line") == "", "empty_line")
        .when(F.instr("line", "\t") == 0, "no_tab")
        .when(key == "", "empty_key")
        .when(key != java_trim(key), "padded_key")
    )
    return lines.select(F.lit(side).alias("side"), "line_id", reason.alias("reason")).where(F.col("reason").isNotNull())
