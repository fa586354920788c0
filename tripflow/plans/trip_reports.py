"""Trip reports from CSV files to saved text: place profiles, the peak day with its hours, and trips per cell.

``run_trip_reports`` takes files, folders or patterns and reads them once. With
``strict`` the place report fails on the first line that a careful reader would
not pass over; ``strict_stops`` tells beforehand where that would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.aggregate import count_by
from tripflow.operators.faults import or_fail, unsplit, with_dropoff_fault, with_place_fault
from tripflow.operators.places import place_cells
from tripflow.operators.trips import TIME_COLUMNS, trip_records
from tripflow.plans.hotspots import LATE_SATURDAY, slot_weekdays
from tripflow.plans.places import PLACE_CELLS_CTES
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.runtime import written
from tripflow.sources import tables
from tripflow.sources.sinks import write_tab_lines
from tripflow.sources.text import scan_counts, scan_lines

REPORTS = ("place_hours", "peak_day", "peak_hours", "cells")
PEAK_HOURS = 10
PLACE_JOB, HOTSPOT_JOB = "place_hours", "hotspots"


def run_trip_reports(spark: SparkSession, trip_files: str | list[str], responses: DataFrame, out_dir: str, strict: bool = False) -> None:
    """Save four reports below ``out_dir``, as tab-separated lines without a header.

    place_hours: place, hour on a 12-hour clock and trips, by place and hour;
    peak_day: the greatest weekday number and its trips; peak_hours: the ten
    greatest hour numbers of that day and their trips, falling; cells: cell and
    trips. Line breaks in a place's name become spaces.
    """
    place_hours, peak_day, peak_hours, cells = (f"{out_dir.rstrip('/')}/{report}" for report in REPORTS)
    places = place_cells(responses).select("place", "cell")
    lines = scan_lines(spark, trip_files)
    if strict:
        lines = checked(lines, places)
    trips = written(trip_records(lines, keep=(), columns=(*TIME_COLUMNS, "cell", "amount")), "trips")

    profile = trips.where("pickup_ts is not null").join(places, "cell")
    profile = count_by(profile.select(F.translate("place", "\r\n", "  ").alias("place"), F.col("hour12").alias("hour")), "place", "hour")
    write_tab_lines(profile, place_hours, ["place", "hour", "n"], order_by=["place", "hour"])

    eligible = trips.where("pickup_ts is not null and amount is not null")
    write_tab_lines(count_by(eligible, "dow").orderBy(F.desc("dow")).limit(1), peak_day, ["dow", "n"])
    day = scan_counts(spark, peak_day, "dow").select(F.col("dow").cast("int"))
    hours = count_by(eligible.join(F.broadcast(day), "dow").select(F.col("hour12").alias("hour")), "hour")
    write_tab_lines(hours.orderBy(F.desc("hour")).limit(PEAK_HOURS), peak_hours, ["hour", "n"], order_by=[F.desc("hour")])

    write_tab_lines(count_by(trips.where("cell is not null"), "cell"), cells, ["cell", "n"])


def checked(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The same lines; reading them fails at one that stops the place report."""
    return with_place_fault(with_dropoff_fault(lines), places).where(or_fail(F.col("place_reason"))).select(*lines.columns)


def strict_stops(lines: DataFrame, places: DataFrame, slot_days: DataFrame) -> DataFrame:
    """For each file and job, the line at which a strict run of this file alone would stop, and why.

    The hotspot job first splits all lines, so a line without a pickup field
    stops it before any drop-off does.
    """
    parts = with_place_fault(with_dropoff_fault(lines), places).withColumn("dow", F.dayofweek("pickup_ts"))
    days = F.broadcast(slot_days.select("dow", F.lit(True).alias("selected")))  # seven at most
    parts = parts.join(days, "dow", "left")

    def first(reason: Column) -> Column:
        return F.min(F.when(reason.isNotNull(), F.struct("line_no", "line_id", reason.alias("reason"))))

    dropoff = F.when(F.col("selected") & F.col("is_record"), F.col("fault"))
    stops = parts.groupBy("file").agg(
        first(F.col("place_reason")).alias(PLACE_JOB), F.coalesce(first(unsplit()), first(dropoff)).alias(HOTSPOT_JOB)
    )
    jobs = F.array(*[F.struct(F.lit(job).alias("job"), F.col(job).alias("stop")) for job in (PLACE_JOB, HOTSPOT_JOB)])
    return stops.select("file", F.inline(jobs)).select(
        "file", "job", F.col("stop.line_no").alias("stop_line_no"), F.col("stop.line_id").alias("stop_line_id"), "stop.reason"
    )


def trip_job_strict_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where strict runs of the place report and the hotspot job would stop in each trip file."""
    lines = tables.trip_lines(spark, tables_dir, "file", "line_no", "line_id", "line")
    places = place_cells(tables.geocode_responses(spark, tables_dir))
    return strict_stops(lines, places, slot_weekdays(tables.time_slots(spark, tables_dir), LATE_SATURDAY))


# --- check SQL (DuckDB) ----------------------------------------------------

TRIP_JOB_STRICT_RUNS_SQL = TRIP_PARTS_CTE.rstrip() + ",\n" + PLACE_CELLS_CTES + r"""
, judged AS (
  SELECT t.file, l.line_no, t.line_id, t.n_fields, t.pickup_ts, t.cell,
    t.n_fields >= 6 AND coalesce(t4 <> 'trip_distance', true) AS is_record,
    CASE WHEN t.n_fields < 11 THEN 'no_dropoff'
         WHEN length(lat_raw) > 8 AND length(lon_raw) > 8 AND (length(lat_t) < 7 OR length(lon_t) < 7) THEN 'bad_dropoff' END AS fault
  FROM typed t JOIN trip_lines l ON t.line_id = l.line_id
), stops AS (
  SELECT file, 'place_hours' AS job, 1 AS step, line_no, line_id,
    coalesce(fault, CASE WHEN pickup_ts IS NULL AND cell IN (SELECT cell FROM places) THEN 'bad_pickup' END) AS reason
  FROM judged WHERE is_record
  UNION ALL SELECT file, 'hotspots', 1, line_no, line_id, 'few_fields' FROM judged WHERE n_fields < 2
  UNION ALL SELECT file, 'hotspots', 2, line_no, line_id, fault FROM judged
  WHERE is_record AND dayofweek(pickup_ts) + 1 IN (SELECT dow FROM time_slots WHERE slot_set = 'late_saturday')
), first_stops AS (
  SELECT file, job, min((step, line_no, line_id, reason)) AS stop FROM stops WHERE reason IS NOT NULL GROUP BY 1, 2
)
SELECT f.file, j.job, stop[2] AS stop_line_no, stop[3] AS stop_line_id, stop[4] AS reason
FROM (SELECT DISTINCT file FROM trip_lines) f CROSS JOIN (VALUES ('place_hours'), ('hotspots')) j(job)
LEFT JOIN first_stops s ON s.file = f.file AND s.job = j.job
"""
