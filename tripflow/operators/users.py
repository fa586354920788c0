"""User dump lines: typed versions and the current version per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import java_trim, to_int_or_null
from tripflow.functions.time import DATETIME_SHAPE

USER_COLUMNS = ["user_id", "display_name", "reputation", "last_seen", "line"]


def user_versions(lines: DataFrame) -> DataFrame:
    """Lines with at least 5 tab fields, an integer user id and a real last-seen time, typed."""
    fields = F.split(F.col("line"), "\t", -1)
    staged = lines.withColumn("__f", fields)
    seen_text = java_trim(F.get(F.col("__f"), 4))
    typed = staged.select(
        "*",
        to_int_or_null(java_trim(F.get(F.col("__f"), 0)), "bigint").alias("user_id"),
        F.get(F.col("__f"), 1).alias("display_name"),
        to_int_or_null(java_trim(F.get(F.col("__f"), 2)), "int").alias("reputation"),
        F.when(seen_text.rlike(DATETIME_SHAPE), seen_text.try_cast("timestamp_ntz")).alias("last_seen"),
    )
    ok = (F.size("__f") >= 5) & F.col("user_id").isNotNull() & F.col("last_seen").isNotNull()
    return typed.where(ok).drop("__f")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per user, the version with the greatest last_seen, ties to the bytewise greatest line.

    A ``max`` over a struct: idempotent and order-free, so merging the same
    versions again, or in any batch order, gives the same table.
    """
    best = F.max(F.struct("last_seen", "line", "display_name", "reputation"))
    picked = versions.groupBy("user_id").agg(best.alias("__b"))
    return picked.select(
        "user_id",
        F.col("__b.display_name").alias("display_name"),
        F.col("__b.reputation").alias("reputation"),
        F.col("__b.last_seen").alias("last_seen"),
        F.col("__b.line").alias("line"),
    )
