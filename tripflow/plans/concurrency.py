"""Trips under way at the same time, to see how many vehicles are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import parse_wall_clock
from tripflow.operators.overlap import peak_overlap
from tripflow.operators.trips import DROPOFF_AT, trip_records
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.sources import tables

ALL_CELLS = "all"


def cell_concurrent_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at once to each drop-off cell, and in the whole city; repeated lines are one trip."""
    dropoff = f"f{DROPOFF_AT}"
    trips = trip_records(tables.trip_lines(spark, tables_dir), keep=("line", dropoff), columns=("pickup_ts", "cell"))
    trips = trips.select(F.md5("line").alias("line"), "cell", "pickup_ts", parse_wall_clock(F.col(dropoff)).alias("dropoff_ts"))
    trips = trips.where("cell is not null and pickup_ts < dropoff_ts").distinct()
    return peak_overlap(trips, "pickup_ts", "dropoff_ts", "cell", ALL_CELLS).withColumnRenamed("peak", "peak_trips")


# --- check SQL (DuckDB) ----------------------------------------------------

CELL_CONCURRENT_TRIPS_SQL = TRIP_PARTS_CTE.rstrip() + r""", ended AS (
  SELECT DISTINCT line, cell, pickup_ts,
    CASE WHEN regexp_full_match(replace(t2, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(replace(t2, '/', '-'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS dropoff_ts
  FROM typed WHERE n_fields >= 6 AND coalesce(t4 <> 'trip_distance', true) AND cell IS NOT NULL
), trips AS (
  SELECT * FROM ended WHERE pickup_ts < dropoff_ts
), counted AS (
  SELECT cell, pickup_ts, dropoff_ts FROM trips UNION ALL SELECT 'all', pickup_ts, dropoff_ts FROM trips
), steps AS (
  SELECT cell, pickup_ts AS moment, 1 AS step FROM counted UNION ALL SELECT cell, dropoff_ts, -1 FROM counted
), moments AS (
  SELECT cell, moment, sum(step) AS step FROM steps GROUP BY 1, 2
), running AS (
  SELECT cell, moment, CAST(sum(step) OVER (PARTITION BY cell ORDER BY moment) AS BIGINT) AS n FROM moments
)
SELECT cell, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM running GROUP BY cell
"""
