"""Trip parsing and counting jobs over the raw ``trip_lines`` table.

Every count is a single scan with a map-side partial aggregate: parsing is a
narrow projection, so the only shuffle carries one partial row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.aggregate import (
    argmax_per_group, count_by, number_per_group, top_distinct_counts, top_k_per_group,
)
from tripflow.operators.line_patterns import with_line_patterns
from tripflow.operators.trips import TIME_COLUMNS, coarse_cell, trip_fields, trip_records, trip_rejects, with_trip_parts
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.runtime import cut_lineage, new_work_dir
from tripflow.sources import tables
from tripflow.sources.sinks import write_lines, write_tab_lines
from tripflow.sources.text import scan_counts


def _timed(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """Trips with a pickup time: its columns and ``more``."""
    lines = tables.trip_lines(spark, tables_dir)
    return trip_records(lines, columns=(*TIME_COLUMNS, *more)).where(F.col("pickup_ts").isNotNull())


# --- parsing -----------------------------------------------------------------

def trip_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional comma fields of every raw trip line, as all-string columns."""
    fielded = trip_fields(tables.trip_lines(spark, tables_dir))
    return fielded.drop("line")


def trip_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trip table."""
    return trip_records(tables.trip_lines(spark, tables_dir))


def run_trip_records(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the typed trip table as Parquet."""
    trip_records_query(spark, tables_dir).write.mode("errorifexists").parquet(out_path)


def trip_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines some trip job would skip or fail on, with the first reason; the job goes on past them."""
    return trip_rejects(tables.trip_lines(spark, tables_dir, "line_id", "file", "line"))


def run_trip_rejects(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    trip_rejects_query(spark, tables_dir).write.mode("errorifexists").parquet(out_path)


def reject_reason_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(trip_rejects_query(spark, tables_dir), "reason")


def reject_line_patterns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines grouped by how they are broken, each group with its period and its first line as an example."""
    lines = with_line_patterns(tables.trip_lines(spark, tables_dir, "line_id", "received_at", "line"))
    first = F.min_by("line", "line_id")
    return lines.groupBy("reason", "n_fields", "pattern").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min("line_id").alias("example_line_id"),
        first.alias("example_line"),
    )


def trip_reject_samples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines numbered by line_id within each reason, so that a dashboard can page through them."""
    rejects = cut_lineage(trip_rejects(tables.trip_lines(spark, tables_dir), keep=("line_id", "line")))
    return number_per_group(rejects, "reason", "line_id").select("reason", "position", "line_id", "line")


def file_ingest_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: lines, header lines, other quarantined lines, accepted lines, arrival span."""
    parts = with_trip_parts(tables.trip_lines(spark, tables_dir, "line_id", "file", "received_at", "line"))
    agg = parts.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason") == "header", 1)).alias("n_headers"),
        F.count(F.when(F.col("reason") != "header", 1)).alias("n_rejected"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select(
        "file", "n_lines", "n_headers", "n_rejected",
        (F.col("n_lines") - F.col("n_headers") - F.col("n_rejected")).alias("n_accepted"),
        "first_received_at", "last_received_at",
    )


# --- counts ------------------------------------------------------------------

def trips_per_weekday_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(_timed(spark, tables_dir), "dow")


def trips_per_hour12_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(_timed(spark, tables_dir).select(F.col("hour12").alias("hour")), "hour")


def trips_per_hour24_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(_timed(spark, tables_dir).select(F.col("hour24").alias("hour")), "hour")


def trips_per_cell_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(trip_records(tables.trip_lines(spark, tables_dir), columns=["cell"]).where(F.col("cell").isNotNull()), "cell")


def trips_per_coarse_cell_query(spark: SparkSession, tables_dir: str, width: int = 6) -> DataFrame:
    return count_by(coarse_cell(tables.trip_lines(spark, tables_dir), width), "coarse_cell")


def weekday_hour_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(_timed(spark, tables_dir).select("dow", F.col("hour24").alias("hour")), "dow", "hour")


def cell_weekday_hour_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = _timed(spark, tables_dir, "cell").where(F.col("cell").isNotNull())
    return count_by(timed.select("cell", "dow", F.col("hour24").alias("hour")), "cell", "dow", "hour")


def cell_daily_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = _timed(spark, tables_dir, "cell").where(F.col("cell").isNotNull())
    return count_by(timed.select(F.to_date("pickup_ts").alias("pickup_date"), "cell"), "pickup_date", "cell")


def peak_hour_per_weekday_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday, the busiest hour of day (ties to the smaller hour) and its count."""
    counts = weekday_hour_counts_query(spark, tables_dir)
    return argmax_per_group(counts, ["dow"], "n", "hour").select("dow", "hour", "n")


def top_cells_per_hour_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    timed = _timed(spark, tables_dir, "cell").where(F.col("cell").isNotNull())
    counts = count_by(timed.select(F.col("hour24").alias("hour"), "cell"), "hour", "cell")
    top = top_k_per_group(counts, ["hour"], [F.col("n").desc(), F.col("cell")], k)
    return top.select("hour", F.col("rank").cast("int"), "cell", "n")


def busiest_cells_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top distinct cell counts; tied cells collapse to the bytewise greatest."""
    return top_distinct_counts(trips_per_cell_query(spark, tables_dir), "cell", k)


def cell_counts_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save per-cell counts as ``cell TAB n`` text in a fresh shared folder and read them back."""
    path = new_work_dir(spark, "cell-counts")
    write_cell_counts(trips_per_cell_query(spark, tables_dir), path)
    return scan_counts(spark, path, key="cell")


def write_cell_counts(counts: DataFrame, path: str) -> None:
    write_tab_lines(counts, path, ["cell", "n"])


# --- repeated deliveries -------------------------------------------------------

def trip_lines_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw line, keeping its earliest arrival (ties: smallest line_id).

    A partial-aggregated ``min`` over a struct: the shuffle carries at most one
    row per distinct line and task, and a heavily repeated line is combined map-side.
    """
    lines = tables.trip_lines(spark, tables_dir, "line", "line_id", "file", "received_at")
    first = lines.groupBy("line").agg(F.min(F.struct("received_at", "line_id", "file")).alias("__first"))
    return first.select(
        "line", F.col("__first.line_id").alias("line_id"), F.col("__first.file").alias("file"),
        F.col("__first.received_at").alias("received_at"),
    )


def run_trip_lines_dedup(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_lines(trip_lines_dedup_query(spark, tables_dir), out_path)


def duplicate_trip_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once, with the number of copies and their ids ascending.

    Line ids are collected only for lines with at least two copies, after a
    count has shown which lines those are, so a line never builds a list unless
    it is really repeated.
    """
    lines = tables.trip_lines(spark, tables_dir, "line", "line_id")
    repeated = count_by(lines, "line", name="n_copies").where(F.col("n_copies") >= 2)
    ids = lines.join(repeated.select("line"), "line", "left_semi").groupBy("line").agg(
        F.sort_array(F.collect_list("line_id")).alias("line_ids")
    )
    return repeated.join(ids, "line").select("line", "n_copies", "line_ids")


# --- check SQL (DuckDB, over the raw tables registered as views) ----------

TRIP_FIELDS_SQL = r"""
WITH stripped AS (
  SELECT line_id, line, regexp_replace(line, ',+$', '') AS s FROM trip_lines
), arr AS (
  SELECT line_id, CASE WHEN s = '' AND line <> '' THEN CAST([] AS VARCHAR[]) ELSE string_split(s, ',') END AS f FROM stripped
)
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
  f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5, f[7] AS f6, f[8] AS f7, f[9] AS f8,
  f[10] AS f9, f[11] AS f10, f[12] AS f11, f[13] AS f12, f[14] AS f13, f[15] AS f14, f[16] AS f15,
  f[17] AS f16, f[18] AS f17, f[19] AS f18
FROM arr
"""

TRIP_RECORDS_SQL = TRIP_PARTS_CTE + "SELECT line_id, pickup_ts, dow, hour12, hour24, cell, amount FROM records"

TRIP_REJECT_SAMPLES_SQL = TRIP_PARTS_CTE + """
SELECT reason, row_number() OVER (PARTITION BY reason ORDER BY line_id) AS position, line_id, line
FROM parts WHERE reason IS NOT NULL
"""

TRIP_REJECTS_SQL = TRIP_PARTS_CTE + "SELECT line_id, file, line, reason FROM parts WHERE reason IS NOT NULL"

REJECT_REASON_COUNTS_SQL = TRIP_PARTS_CTE + "SELECT reason, count(*) AS n FROM parts WHERE reason IS NOT NULL GROUP BY reason"

FILE_INGEST_AUDIT_SQL = TRIP_PARTS_CTE + """
SELECT file, count(*) AS n_lines,
  count(*) FILTER (WHERE reason = 'header') AS n_headers,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'header') AS n_rejected,
  count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM parts GROUP BY file
"""

TRIPS_PER_WEEKDAY_SQL = TRIP_PARTS_CTE + "SELECT dow, count(*) AS n FROM records WHERE pickup_ts IS NOT NULL GROUP BY dow"

TRIPS_PER_HOUR12_SQL = TRIP_PARTS_CTE + "SELECT hour12 AS hour, count(*) AS n FROM records WHERE pickup_ts IS NOT NULL GROUP BY 1"

TRIPS_PER_HOUR24_SQL = TRIP_PARTS_CTE + "SELECT hour24 AS hour, count(*) AS n FROM records WHERE pickup_ts IS NOT NULL GROUP BY 1"

TRIPS_PER_CELL_SQL = TRIP_PARTS_CTE + "SELECT cell, count(*) AS n FROM records WHERE cell IS NOT NULL GROUP BY cell"

TRIPS_PER_COARSE_CELL_SQL = TRIP_PARTS_CTE + "SELECT coarse_cell, count(*) AS n FROM records WHERE cell IS NOT NULL GROUP BY 1"

WEEKDAY_HOUR_COUNTS_SQL = TRIP_PARTS_CTE + """
SELECT dow, hour24 AS hour, count(*) AS n FROM records WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
"""

CELL_WEEKDAY_HOUR_COUNTS_SQL = TRIP_PARTS_CTE + """
SELECT cell, dow, hour24 AS hour, count(*) AS n FROM records
WHERE pickup_ts IS NOT NULL AND cell IS NOT NULL GROUP BY 1, 2, 3
"""

CELL_DAILY_COUNTS_SQL = TRIP_PARTS_CTE + """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, cell, count(*) AS n FROM records
WHERE pickup_ts IS NOT NULL AND cell IS NOT NULL GROUP BY 1, 2
"""

PEAK_HOUR_PER_WEEKDAY_SQL = TRIP_PARTS_CTE + """
, c AS (SELECT dow, hour24 AS hour, count(*) AS n FROM records WHERE pickup_ts IS NOT NULL GROUP BY 1, 2)
SELECT dow, hour, n FROM c QUALIFY row_number() OVER (PARTITION BY dow ORDER BY n DESC, hour) = 1
"""

TOP_CELLS_PER_HOUR_SQL = TRIP_PARTS_CTE + """
, c AS (SELECT hour24 AS hour, cell, count(*) AS n FROM records
        WHERE pickup_ts IS NOT NULL AND cell IS NOT NULL GROUP BY 1, 2),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, cell) AS INTEGER) AS rank, cell, n FROM c)
SELECT * FROM r WHERE rank <= 5
"""

BUSIEST_CELLS_SQL = TRIP_PARTS_CTE + """
, c AS (SELECT cell, count(*) AS n FROM records WHERE cell IS NOT NULL GROUP BY cell)
SELECT max(cell) AS cell, n FROM c GROUP BY n ORDER BY n DESC LIMIT 5
"""

CELL_COUNTS_TEXT_SQL = TRIPS_PER_CELL_SQL

TRIP_LINES_DEDUP_SQL = """
SELECT line, arg_min(line_id, (received_at, line_id)) AS line_id, arg_min(file, (received_at, line_id)) AS file,
  min(received_at) AS received_at
FROM trip_lines GROUP BY line
"""

DUPLICATE_TRIP_LINES_SQL = """
SELECT line, count(*) AS n_copies, list_sort(list(line_id)) AS line_ids FROM trip_lines GROUP BY line HAVING count(*) >= 2
"""
