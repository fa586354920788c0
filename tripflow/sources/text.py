"""Text-file scans: raw lines, keyed lines, quoted CSV and saved count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import first_tab_field


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a file, folder or glob as one ``line`` row per text line."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def scan_keyed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines keyed by their first tab field (the whole line when there is no tab)."""
    return scan_lines(spark, paths).select(first_tab_field("line").alias("key"), "line")


def scan_counts(spark: SparkSession, paths: str | list[str], key: str = "key") -> DataFrame:
    """Read ``key TAB n`` lines; the split is at the last tab so keys may hold commas or tabs."""
    parts = r"^(.*)\t([^\t]*)$"
    return scan_lines(spark, paths).select(
        F.regexp_extract("line", parts, 1).alias(key),
        F.regexp_extract("line", parts, 2).try_cast("bigint").alias("n"),
    )


def scan_quoted_csv(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Comma-separated text whose fields may be wrapped in double quotes with doubled inner quotes."""
    return spark.read.csv(paths, schema=schema, sep=",", quote='"', escape='"', header=False, mode="PERMISSIVE")
