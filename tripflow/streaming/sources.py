"""Streaming readers of landing folders where raw table files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_LINES_SCHEMA = "line_id BIGINT, file STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, line STRING"
KEYED_LINES_SCHEMA = "line_id BIGINT, line STRING"


def read_landing(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``path`` as a stream, oldest first, all that have arrived or at most ``files_per_batch`` per micro-batch."""
    stream = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def trip_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_landing(spark, path, TRIP_LINES_SCHEMA, files_per_batch)


def comment_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_landing(spark, path, KEYED_LINES_SCHEMA, files_per_batch)
