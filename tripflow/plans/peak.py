"""Peak-day jobs: the peak weekday, then that day's hourly counts.

Both steps come from one scan: eligible trips are counted per (weekday, hour)
once, a partial-aggregated table of at most 7 x 24 rows, and the day choice is
a one-row aggregate of it joined back by broadcast.  The day never passes
through the driver and the trip table is never scanned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.aggregate import count_by
from tripflow.operators.trips import TIME_COLUMNS, trip_records, with_trip_parts
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.sources import tables
from tripflow.sources.sinks import write_tab_lines


# Lines that a strict run passes over; any other unreadable line stops it.
SKIPPED = ("few_fields", "header", "no_pickup")


def with_stop_reason(lines: DataFrame) -> DataFrame:
    """Trips and the lines that stop a strict run, which have a ``stop_reason``: bad_pickup or bad_amount."""
    parts = with_trip_parts(lines).where(~F.coalesce(F.col("reason").isin(*SKIPPED), F.lit(False)))
    stop = F.when(F.col("pickup_ts").isNull(), "bad_pickup").when(F.col("amount").isNull(), "bad_amount")
    return parts.withColumn("stop_reason", stop)


def strict_trips(lines: DataFrame) -> DataFrame:
    """Eligible trips; the job fails on the first line whose pickup time or amount can't be read."""
    message = F.concat(F.lit("unreadable trip line ("), "stop_reason", F.lit("): "), "line")
    readable = F.when(F.col("stop_reason").isNull(), True).otherwise(F.raise_error(message).cast("boolean"))
    return with_stop_reason(lines).where(readable)


def eligible_trips(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Trip records with both a pickup time and a total amount."""
    if strict:
        return strict_trips(tables.trip_lines(spark, tables_dir))
    trips = trip_records(tables.trip_lines(spark, tables_dir), columns=(*TIME_COLUMNS, "amount"))
    return trips.where(F.col("pickup_ts").isNotNull() & F.col("amount").isNotNull())


def _day_hour_counts(spark: SparkSession, tables_dir: str, clock: int, strict: bool = False) -> DataFrame:
    hour = "hour12" if clock == 12 else "hour24"
    return count_by(eligible_trips(spark, tables_dir, strict).select("dow", F.col(hour).alias("hour")), "dow", "hour")


def peak_weekday_query(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The greatest weekday number among eligible trips, with its trip count."""
    per_day = count_by(eligible_trips(spark, tables_dir, strict).select("dow"), "dow")
    return per_day.orderBy(F.col("dow").desc()).limit(1)


def peak_day_hours_query(
    spark: SparkSession, tables_dir: str, k: int = 10, clock: int = 12, strict: bool = False
) -> DataFrame:
    """Hours of the peak weekday (by weekday number), the ``k`` greatest hour numbers with counts."""
    counts = _day_hour_counts(spark, tables_dir, clock, strict)
    # The counts have at most 7 x 24 rows (a domain bound), so one window over
    # all of them is cheap and keeps the plan to a single scan of the trips.
    with_peak = counts.withColumn("__peak", F.max("dow").over(Window.partitionBy()))
    day = with_peak.where(F.col("dow") == F.col("__peak"))
    return day.orderBy(F.col("hour").desc()).limit(k).select("dow", "hour", "n")


def peak_day_hours_by_count_query(spark: SparkSession, tables_dir: str, k: int = 10, clock: int = 24) -> DataFrame:
    """The busiest weekday by count (ties: smaller weekday), then its ``k`` busiest hours (ties: smaller hour)."""
    counts = _day_hour_counts(spark, tables_dir, clock)
    # At most 7 x 24 rows: rank the days over all of them in one window, one scan of the trips.
    day_n = F.sum("n").over(Window.partitionBy("dow"))
    ranked = counts.withColumn("__day_n", day_n).withColumn(
        "__best", F.max(F.struct(F.col("__day_n").alias("n"), (-F.col("dow")).alias("neg_dow"))).over(Window.partitionBy())
    )
    day = ranked.where(F.col("dow") == -F.col("__best.neg_dow"))
    return day.orderBy(F.col("n").desc(), F.col("hour")).limit(k).select("dow", "hour", "n")


def peak_day_strict_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the first line that would stop a strict run, and the trips before it."""
    lines = tables.trip_lines(spark, tables_dir, "line_id", "file", "line_no", "line")
    place = F.struct("line_no", "line_id")
    read = with_stop_reason(lines).select("file", place.alias("at"), "stop_reason")
    stopping = F.when(F.col("stop_reason").isNotNull(), F.struct("at", "stop_reason"))
    stops = read.groupBy(F.col("file").alias("stop_file")).agg(F.min(stopping).alias("stop"))
    before = read.where("stop_reason is null").join(stops, F.col("file").eqNullSafe(F.col("stop_file")))
    before = before.where(F.col("stop").isNull() | (F.col("at") < F.col("stop.at")))
    trips = before.groupBy(F.col("stop_file").alias("trip_file")).agg(F.count(F.lit(1)).alias("n"))
    files = lines.select("file").distinct()
    found = files.join(stops, F.col("file").eqNullSafe(F.col("stop_file")), "left")
    return found.join(trips, F.col("file").eqNullSafe(F.col("trip_file")), "left").select(
        "file",
        F.coalesce("n", F.lit(0)).alias("n_trips"),
        F.col("stop.at.line_no").alias("stop_line_no"),
        F.col("stop.at.line_id").alias("stop_line_id"),
        F.col("stop.stop_reason").alias("reason"),
    )


def run_peak_day_hours(
    spark: SparkSession, tables_dir: str, day_out: str, hours_out: str, k: int = 10, strict: bool = False
) -> None:
    """Write the peak day as ``dow TAB n`` and its hours as ``hour TAB n`` lines, hour descending.

    A ``strict`` run fails on a line whose pickup time or amount can't be read; other runs leave it out.
    """
    write_tab_lines(peak_weekday_query(spark, tables_dir, strict), day_out, ["dow", "n"])
    hours = peak_day_hours_query(spark, tables_dir, k, strict=strict)
    write_tab_lines(hours.coalesce(1), hours_out, ["hour", "n"], order_by=[F.col("hour").desc()])


# --- check SQL (DuckDB) ----------------------------------------------------

_ELIGIBLE = TRIP_PARTS_CTE.rstrip() + """,
eligible AS (SELECT * FROM records WHERE pickup_ts IS NOT NULL AND amount IS NOT NULL)
"""

PEAK_WEEKDAY_SQL = _ELIGIBLE + """
SELECT dow, count(*) AS n FROM eligible WHERE dow = (SELECT max(dow) FROM eligible) GROUP BY dow
"""

PEAK_DAY_HOURS_SQL = _ELIGIBLE + """
SELECT dow, hour12 AS hour, count(*) AS n FROM eligible WHERE dow = (SELECT max(dow) FROM eligible)
GROUP BY 1, 2 ORDER BY hour DESC LIMIT 10
"""

PEAK_DAY_HOURS_BY_COUNT_SQL = _ELIGIBLE + """
, peak AS (SELECT dow FROM eligible GROUP BY dow ORDER BY count(*) DESC, dow LIMIT 1)
SELECT dow, hour24 AS hour, count(*) AS n FROM eligible WHERE dow = (SELECT dow FROM peak)
GROUP BY 1, 2 ORDER BY n DESC, hour LIMIT 10
"""

PEAK_DAY_STRICT_RUN_SQL = """
WITH numbered AS (SELECT line_id AS id, line_no FROM trip_lines), """ + TRIP_PARTS_CTE.strip().removeprefix("WITH") + """
, read AS (
  SELECT p.file, n.line_no, p.line_id,
    CASE WHEN pickup_ts IS NULL THEN 'bad_pickup' WHEN amount IS NULL THEN 'bad_amount' END AS stop
  FROM parts p JOIN numbered n ON n.id = p.line_id
  WHERE coalesce(reason NOT IN ('few_fields', 'header', 'no_pickup'), true)
), ordered AS (
  SELECT *, count(stop) OVER (PARTITION BY file ORDER BY line_no, line_id) AS stops FROM read
), files AS (SELECT DISTINCT file FROM trip_lines)
SELECT f.file, count(*) FILTER (WHERE o.stops = 0) AS n_trips,
  min(line_no) FILTER (WHERE stop IS NOT NULL AND stops = 1) AS stop_line_no,
  min(line_id) FILTER (WHERE stop IS NOT NULL AND stops = 1) AS stop_line_id,
  min(stop) FILTER (WHERE stop IS NOT NULL AND stops = 1) AS reason
FROM files f LEFT JOIN ordered o ON o.file = f.file GROUP BY f.file
"""
