"""Grid cells: text prefixes of drop-off coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.text import java_trim

CELL_WIDTH = 7
# Untrimmed coordinates must be longer than this many characters to be used.
MIN_RAW_COORD_LENGTH = 8


def grid_cell(lat: Column, lon: Column, width: int = CELL_WIDTH) -> Column:
    """'lat,lon' from the first ``width`` characters of each trimmed coordinate.

    NULL when either coordinate is missing, has at most 8 characters untrimmed,
    or is shorter than the standard 7-character prefix once trimmed.
    """
    lat_t, lon_t = java_trim(lat), java_trim(lon)
    usable = (
        (F.length(lat) > MIN_RAW_COORD_LENGTH)
        & (F.length(lon) > MIN_RAW_COORD_LENGTH)
        & (F.length(lat_t) >= CELL_WIDTH)
        & (F.length(lon_t) >= CELL_WIDTH)
    )
    return F.when(
        usable,
        F.concat(F.substring(lat_t, 1, width), F.lit(","), F.substring(lon_t, 1, width)),
    )


def pad_coordinate(text: Column, width: int = CELL_WIDTH) -> Column:
    """Coordinate text widened to a cell prefix: add '.' if missing, right-pad with '0', cut to width."""
    dotted = F.when(F.instr(text, ".") == 0, F.concat(text, F.lit("."))).otherwise(text)
    return F.rpad(dotted, width, "0")


CELL_PATTERN = r"^[0-9]{2}\.[0-9]{4},-[0-9]{2}\.[0-9]{3}$"
