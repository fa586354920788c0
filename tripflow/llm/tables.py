"""Readers of the document tables, and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.runtime import new_work_dir
from tripflow.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", *columns)


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark", "item_id", "text")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written table survives lost executors, is computed once however often
    it is read, and tells the planner its true size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with new names for all columns but the ``used`` ones, so that an operator's own columns clash with none."""
    return docs.toDF(*[c if c in used else f"own_column_{i}" for i, c in enumerate(docs.columns)])


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their names, from a table made of ``set_aside(docs, ...)``."""
    hidden = [f"own_column_{i}" for i in range(len(docs.columns))]
    return found.select(*[F.col(h if h in found.columns else c).alias(c) for h, c in zip(hidden, docs.columns)])
