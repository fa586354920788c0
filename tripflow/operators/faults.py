"""Faults that stop a strict run of a trip job; other runs leave such lines out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import CELL_WIDTH, MIN_RAW_COORD_LENGTH, grid_cell
from tripflow.functions.text import java_trim
from tripflow.functions.time import parse_wall_clock
from tripflow.operators.trips import (
    DISTANCE_AT, DROPOFF_LAT_AT, DROPOFF_LON_AT, HEADER_MARK, MIN_FIELDS, PICKUP_AT, trip_fields,
)
from tripflow.runtime import with_columns_once


def with_dropoff_fault(lines: DataFrame) -> DataFrame:
    """Add n_fields, is_record, pickup_ts, cell and ``fault``: no_dropoff or bad_dropoff.

    A drop-off is bad if both coordinates look long enough, but one of them is
    mostly blanks. Short coordinates, such as a plain 0, are no fault.
    """
    pickup, distance, lat, lon = (F.col(f"f{i}") for i in (PICKUP_AT, DISTANCE_AT, DROPOFF_LAT_AT, DROPOFF_LON_AT))
    looks_long = (F.length(lat) > MIN_RAW_COORD_LENGTH) & (F.length(lon) > MIN_RAW_COORD_LENGTH)
    is_short = F.least(F.length(java_trim(lat)), F.length(java_trim(lon))) < CELL_WIDTH
    is_header = F.coalesce(java_trim(distance) == HEADER_MARK, F.lit(False))
    return with_columns_once(
        trip_fields(lines),
        is_record=(F.col("n_fields") >= MIN_FIELDS) & ~is_header,
        pickup_ts=parse_wall_clock(pickup),
        cell=grid_cell(lat, lon),
        fault=F.when(F.col("n_fields") <= DROPOFF_LAT_AT, "no_dropoff").when(looks_long & is_short, "bad_dropoff"),
    ).select(*lines.columns, "n_fields", "is_record", "pickup_ts", "cell", "fault")


def with_place_fault(parts: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``place_reason``: why a line stops the place report, if it does."""
    known = places.select("cell", F.lit(True).alias("__known")).distinct()
    unreadable = F.col("__known") & F.col("pickup_ts").isNull()
    reason = F.when(F.col("is_record"), F.coalesce(F.col("fault"), F.when(unreadable, "bad_pickup")))
    return parts.join(known, "cell", "left").select(*parts.columns, reason.alias("place_reason"))


def or_fail(reason: Column) -> Column:
    """True where there is no reason; elsewhere the job fails with it and the line."""
    message = F.concat(F.lit("unreadable trip line ("), reason, F.lit("): "), F.col("line"))
    return F.when(reason.isNull(), True).otherwise(F.raise_error(message).cast("boolean"))


def unsplit() -> Column:
    """few_fields for a line that ends before its pickup field."""
    return F.when(F.col("n_fields") <= PICKUP_AT, "few_fields")
