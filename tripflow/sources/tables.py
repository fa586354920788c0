"""The raw input tables, one Parquet dataset per name inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_LINES = "trip_lines"
GEOCODE_RESPONSES = "geocode_responses"
TIME_SLOTS = "time_slots"
USER_LINES = "user_lines"
COMMENT_LINES = "comment_lines"
QA_LINES = "qa_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, keeping only ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def trip_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_LINES, *(columns or ("line_id", "line")))


def geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GEOCODE_RESPONSES, "response_id", "place", "fetched_at", "body")


def time_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TIME_SLOTS, "slot_set", "dow", "hour")


def user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_LINES, "line_id", "line")


def comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMENT_LINES, "line_id", "line")


def qa_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QA_LINES, "line_id", "file", "line")
