"""The trip parser's steps as separate, composable ``DataFrame -> DataFrame`` functions.

They apply to the output of ``trip_fields`` (columns ``n_fields`` and
``f0``..``f18``) and can be chained with ``df.transform``.  ``with_trip_parts``
fuses the same rules into one projection for the end-to-end jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import CELL_WIDTH, grid_cell, pad_coordinate
from tripflow.functions.text import java_trim, to_float_or_null
from tripflow.functions.time import hour12, parse_wall_clock
from tripflow.operators.trips import DISTANCE_AT, DROPOFF_LAT_AT, DROPOFF_LON_AT, HEADER_MARK, MIN_FIELDS, PICKUP_AT, TOTAL_AMOUNT_AT

MIN_TIMESTAMP_CHARS = 2


def _f(i: int):
    return F.col(f"f{i}")


def filter_min_fields(df: DataFrame, n: int = MIN_FIELDS) -> DataFrame:
    """Keep rows with at least ``n`` fields."""
    return df.where(F.col("n_fields") >= n)


def filter_headers(df: DataFrame) -> DataFrame:
    """Drop rows whose trimmed field 4 is exactly 'trip_distance' (case-sensitive), wherever they occur."""
    return df.where(~F.coalesce(java_trim(_f(DISTANCE_AT)) == HEADER_MARK, F.lit(False)))


def filter_has_timestamp(df: DataFrame) -> DataFrame:
    """Keep rows whose trimmed pickup text is longer than two characters."""
    return df.where(F.length(java_trim(_f(PICKUP_AT))) > MIN_TIMESTAMP_CHARS)


def filter_valid_coords(df: DataFrame) -> DataFrame:
    """Keep rows whose untrimmed drop-off coordinates are both longer than 8 characters."""
    return df.where((F.length(_f(DROPOFF_LAT_AT)) > 8) & (F.length(_f(DROPOFF_LON_AT)) > 8))


def with_pickup_ts(df: DataFrame) -> DataFrame:
    """Add ``pickup_ts``: dash- or slash-separated pickup text as a wall-clock timestamp, NULL if not real."""
    return df.withColumn("pickup_ts", parse_wall_clock(_f(PICKUP_AT)))


def with_time_parts(df: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Add ``dow`` (Sunday 1 .. Saturday 7), ``hour12`` (0-11) and ``hour24`` (0-23)."""
    hour24 = F.hour(ts)
    return df.withColumn("dow", F.dayofweek(ts)).withColumn("hour12", hour12(hour24)).withColumn("hour24", hour24)


def with_grid_cell(df: DataFrame, width: int = CELL_WIDTH, name: str = "cell") -> DataFrame:
    """Add the drop-off grid cell: ``width``-character prefixes of trimmed latitude and longitude."""
    return df.withColumn(name, grid_cell(_f(DROPOFF_LAT_AT), _f(DROPOFF_LON_AT), width))


def with_amount(df: DataFrame) -> DataFrame:
    """Add ``amount``: the trimmed total-amount field as FLOAT, NULL if not a decimal number."""
    return df.withColumn("amount", to_float_or_null(java_trim(_f(TOTAL_AMOUNT_AT))))


def filter_cell(df: DataFrame, lat: str, lon: str, cell: str = "cell") -> DataFrame:
    """Keep trips in the grid cell of the point (``lat``, ``lon``) given as coordinate text."""
    target = F.concat(pad_coordinate(F.lit(lat)), F.lit(","), pad_coordinate(F.lit(lon)))
    return df.where(F.col(cell) == target)


def filter_weekday(df: DataFrame, dow: int, col: str = "dow") -> DataFrame:
    """Keep trips on one weekday (Sunday 1 .. Saturday 7)."""
    return df.where(F.col(col) == dow)
