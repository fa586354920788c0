"""Parsing raw trip lines: positional fields, typed trip records and the quarantine.

All three are narrow, per-row projections: they add no shuffle, keep whole-stage
code generation, and Catalyst prunes whatever a later step does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import CELL_WIDTH, MIN_RAW_COORD_LENGTH, grid_cell
from tripflow.functions.text import comma_fields, java_trim, to_float_or_null
from tripflow.functions.time import hour12, parse_wall_clock
from tripflow.runtime import with_columns_once

N_TRIP_FIELDS = 19
# Positions of the fields the trip jobs read (0-based).
PICKUP_AT = 1
DROPOFF_AT = 2
DISTANCE_AT = 4
PICKUP_LON_AT = 5
PICKUP_LAT_AT = 6
DROPOFF_LON_AT = 9
DROPOFF_LAT_AT = 10
TOTAL_AMOUNT_AT = 18
MIN_FIELDS = 6
HEADER_MARK = "trip_distance"

FIELD_NAMES = [f"f{i}" for i in range(N_TRIP_FIELDS)]

# Quarantine reasons, in the order they are tested.
REASONS = ("few_fields", "header", "no_pickup", "bad_pickup", "no_dropoff", "bad_dropoff", "bad_amount")


def trip_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``n_fields`` and ``f0``..``f18``: the comma fields as exact, untrimmed text.

    A field at or beyond ``n_fields`` is NULL; fields after 18 are not returned.
    """
    with_arr = with_columns_once(lines, __fields=comma_fields(line))
    return with_arr.select(
        *lines.columns,
        F.size("__fields").cast("int").alias("n_fields"),
        *[F.get(F.col("__fields"), i).alias(name) for i, name in enumerate(FIELD_NAMES)],
    )


def _f(i: int) -> Column:
    return F.col(FIELD_NAMES[i])


def with_trip_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """All derived trip columns on every line, plus the first quarantine reason (NULL if none).

    Columns added: n_fields, pickup_ts, dow, hour12, hour24, cell, amount, is_record, reason.
    ``is_record`` marks lines with at least six fields that are not header lines.
    """
    fielded = trip_fields(lines, line)
    pickup_text = java_trim(_f(PICKUP_AT))
    distance = java_trim(_f(DISTANCE_AT))
    lat, lon = _f(DROPOFF_LAT_AT), _f(DROPOFF_LON_AT)
    typed = with_columns_once(
        fielded.select(*lines.columns, "n_fields", *FIELD_NAMES),
        __pickup_text=pickup_text,
        __distance=distance,
        pickup_ts=parse_wall_clock(_f(PICKUP_AT)),
        cell=grid_cell(lat, lon),
        amount=to_float_or_null(java_trim(_f(TOTAL_AMOUNT_AT))),
    )
    hour24 = F.hour("pickup_ts")
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, "few_fields")
        .when(F.col("__distance") == HEADER_MARK, "header")
        .when(F.length("__pickup_text") <= 2, "no_pickup")
        .when(F.col("pickup_ts").isNull(), "bad_pickup")
        .when(F.col("n_fields") <= DROPOFF_LAT_AT, "no_dropoff")
        .when(F.col("cell").isNull(), "bad_dropoff")
        .when(F.col("amount").isNull(), "bad_amount")
    )
    return typed.select(
        *lines.columns,
        "n_fields",
        "pickup_ts",
        F.dayofweek("pickup_ts").alias("dow"),
        hour12(hour24).alias("hour12"),
        hour24.alias("hour24"),
        "cell",
        "amount",
        ((F.col("n_fields") >= MIN_FIELDS) & ~F.coalesce(F.col("__distance") == HEADER_MARK, F.lit(False))).alias("is_record"),
        reason.alias("reason"),
    )


TIME_COLUMNS = ("pickup_ts", "dow", "hour12", "hour24")
RECORD_COLUMNS = (*TIME_COLUMNS, "cell", "amount")


def trip_records(
    lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",), columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Typed trips: every non-header line with at least six fields.

    pickup_ts is NULL when the pickup text is not a real ``yyyy-MM-dd HH:mm:ss``
    (slashes allowed); dow/hour12/hour24 follow it.  cell is the drop-off grid
    cell or NULL; amount is the total as FLOAT or NULL.  Only what the chosen
    ``columns`` need is parsed.
    """
    is_header = F.coalesce(java_trim(_f(DISTANCE_AT)) == HEADER_MARK, F.lit(False))
    records = trip_fields(lines, line).where((F.col("n_fields") >= MIN_FIELDS) & ~is_header)
    typed = {
        "pickup_ts": parse_wall_clock(_f(PICKUP_AT)),
        "cell": grid_cell(_f(DROPOFF_LAT_AT), _f(DROPOFF_LON_AT)),
        "amount": to_float_or_null(java_trim(_f(TOTAL_AMOUNT_AT))),
    }
    needed = {"pickup_ts" if c in TIME_COLUMNS else c for c in columns}
    records = with_columns_once(records, **{name: parsed for name, parsed in typed.items() if name in needed})
    hour24 = F.hour("pickup_ts")
    parts = {"dow": F.dayofweek("pickup_ts"), "hour12": hour12(hour24), "hour24": hour24}
    return records.select(*keep, *[parts[c].alias(c) if c in parts else c for c in columns])


def trip_rejects(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id", "file", "line")) -> DataFrame:
    """Quarantine: each line some trip job would skip or fail on, with its first reason."""
    parts = with_trip_parts(lines, line)
    return parts.where(F.col("reason").isNotNull()).select(*keep, "reason")


def coarse_cell(lines: DataFrame, width: int, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Trip records with a cell, re-binned to ``width``-character coordinate prefixes."""
    fielded = trip_fields(lines, line)
    lat, lon = _f(DROPOFF_LAT_AT), _f(DROPOFF_LON_AT)
    is_record = (F.col("n_fields") >= MIN_FIELDS) & (java_trim(_f(DISTANCE_AT)) != HEADER_MARK)
    return (
        fielded.where(is_record)
        .select(*keep, grid_cell(lat, lon, CELL_WIDTH).alias("cell"), grid_cell(lat, lon, width).alias("coarse_cell"))
        .where(F.col("cell").isNotNull())
    )


__all__ = [
    "trip_fields",
    "with_trip_parts",
    "trip_records",
    "trip_rejects",
    "coarse_cell",
    "REASONS",
    "MIN_RAW_COORD_LENGTH",
]
