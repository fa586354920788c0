"""Demand forecast per drop-off cell and hour for the week after the data ends.

Seasonal average: the forecast for an hour of the coming week is the mean
count at the same weekday and hour over the last ``weeks`` weeks (weeks
without trips count as zero).  It is a pure aggregation: each trip is moved
forward by whole weeks into the forecast week and counted there.  Trips are
parsed once into hourly counts, which also tell where history ends.  Pickups
later than their line's arrival are typing errors and don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import wall_clock_hour
from tripflow.operators.trips import trip_records
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.runtime import cut_lineage
from tripflow.sources import tables

HISTORY_WEEKS = 4
WEEK_HOURS = 7 * 24


def hourly_cell_counts(trips: DataFrame) -> DataFrame:
    """Trips per (cell, pickup hour)."""
    hourly = trips.select("cell", wall_clock_hour(F.col("pickup_ts")).alias("pickup_hour"))
    return hourly.groupBy("cell", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))


def seasonal_forecast(hourly: DataFrame, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Mean of the last ``weeks`` same-weekday-same-hour counts, for each hour of the following week."""
    start = hourly.select(F.max("pickup_hour")).scalar()
    start = F.timestamp_add("HOUR", F.lit(1), start)
    back = F.timestamp_diff("HOUR", F.col("pickup_hour"), start)
    recent = hourly.withColumn("__back", back).where(F.col("__back").between(1, weeks * WEEK_HOURS))
    shifted = recent.select(
        "cell", "n",
        F.timestamp_add("HOUR", (F.floor((F.col("__back") - 1) / WEEK_HOURS) + 1) * WEEK_HOURS, F.col("pickup_hour")).alias("forecast_hour"),
    )
    summed = shifted.groupBy("cell", "forecast_hour").agg(F.sum("n").alias("__n"))
    return summed.select(
        "cell", "forecast_hour",
        F.dayofweek("forecast_hour").alias("dow"), F.hour("forecast_hour").alias("hour"),
        (F.col("__n") / F.lit(float(weeks))).alias("forecast_n"),
    )


def cell_demand_forecast_query(spark: SparkSession, tables_dir: str, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Forecast trips per cell and hour for the week after the last pickup hour in the data."""
    lines = tables.trip_lines(spark, tables_dir, "line_id", "received_at", "line")
    trips = trip_records(lines, keep=("line_id", "received_at"))
    arrived = F.coalesce(F.col("pickup_ts") <= F.col("received_at"), F.lit(True))
    trips = trips.where(F.col("pickup_ts").isNotNull() & F.col("cell").isNotNull() & arrived)
    return seasonal_forecast(cut_lineage(hourly_cell_counts(trips)), weeks)


CELL_DEMAND_FORECAST_SQL = TRIP_PARTS_CTE + """
, hourly AS (SELECT cell, date_trunc('hour', pickup_ts) AS pickup_hour, count(*) AS n FROM records
             WHERE pickup_ts IS NOT NULL AND cell IS NOT NULL AND coalesce(pickup_ts <= received_at, true) GROUP BY 1, 2),
s AS (SELECT max(pickup_hour) + INTERVAL 1 HOUR AS start FROM hourly),
recent AS (SELECT cell, n, pickup_hour, CAST(date_diff('hour', pickup_hour, s.start) AS BIGINT) AS back FROM hourly, s),
shifted AS (SELECT cell, n, pickup_hour + to_hours(CAST((floor((back - 1) / 168) + 1) * 168 AS BIGINT)) AS forecast_hour
            FROM recent WHERE back BETWEEN 1 AND 4 * 168)
SELECT cell, forecast_hour, CAST(dayofweek(forecast_hour) + 1 AS INTEGER) AS dow, CAST(hour(forecast_hour) AS INTEGER) AS hour,
  sum(n) / 4.0 AS forecast_n
FROM shifted GROUP BY cell, forecast_hour
"""
