"""Counting and ranking operators.

Counts are plain ``groupBy().count()`` so Spark combines partial counts on the
map side before the shuffle: a hot key costs one partial row per task, not one
row per trip.  Top-k reports use ``TakeOrderedAndProject`` (global) or a
``row_number`` filter that Spark turns into a map-side window group limit
(per group), so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """One row per distinct key combination that occurs, with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows overall (a distributed two-phase top-k)."""
    return df.orderBy(*order_cols).limit(k)


def top_distinct_counts(counts: DataFrame, key: str, k: int = 5, n: str = "n") -> DataFrame:
    """The ``k`` greatest distinct counts, each once, with the bytewise greatest key having it.

    Tied keys collapse into one row.  The regrouping by count is partially
    aggregated, so a count shared by millions of keys stays cheap.
    """
    by_count = counts.groupBy(n).agg(F.max(key).alias(key))
    return by_count.orderBy(F.col(n).desc()).limit(k).select(key, n)


def argmax_per_group(df: DataFrame, group_cols: Sequence[str], value: str, tie_key: str) -> DataFrame:
    """Per group, the row with the greatest ``value``; ties go to the smallest ``tie_key``.

    Computed as a partial-aggregated ``max`` over a struct, not a window.
    """
    best = F.max(F.struct(F.col(value).alias("v"), (-F.col(tie_key)).alias("neg_tie")))
    return df.groupBy(*group_cols).agg(best.alias("__best")).select(
        *group_cols, (-F.col("__best.neg_tie")).alias(tie_key), F.col("__best.v").alias(value)
    )


def number_per_group(df: DataFrame, group: str, by: str, name: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... by the integer column ``by``, without a whole group in one task.

    ``by`` is cut into ranges of about equal numbers of rows. Rows are numbered
    inside their range, after the counted rows of the ranges before it. ``df``
    is read several times.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx(by, [i / ranges for i in range(ranges)])).first()[0] or []
    starts = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>")
    placed = df.withColumn("__range", F.size(F.filter(starts, lambda start: start <= F.col(by))))
    counts = placed.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    rank = F.row_number().over(Window.partitionBy(group, "__range").orderBy(by))
    numbered = placed.withColumn("__rank", rank).join(counts, [group, "__range"])
    return numbered.select(*df.columns, (F.col("__before") + F.col("__rank")).alias(name))
