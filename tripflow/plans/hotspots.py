"""Time-slot jobs: trips in named (weekday, hour) slot sets and their busiest drop-off cells.

Slot tables are bounded by their domain (at most 7 x 24 slots per set), so the
slot side of every join is broadcast and trips are selected inside the scan
stage.  Counting per set first aggregates trips by (weekday, hour, cell), so the
fan-out to sets multiplies aggregated rows, never trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.aggregate import count_by, top_distinct_counts, top_k, top_k_per_group
from tripflow.operators.bloom import bloom_probe, build_bloom
from tripflow.operators.faults import or_fail, unsplit, with_dropoff_fault
from tripflow.operators.trips import TIME_COLUMNS, trip_records
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.sources import tables
from tripflow.sources.sinks import write_lines, write_tab_lines
from tripflow.sources.text import scan_counts, scan_lines

LATE_SATURDAY = "late_saturday"
# Slot filters are sized for 500 keys at a 10% false-positive rate.
SLOT_FILTER_KEYS = 500
SLOT_FILTER_FPP = 0.1
# Folders of the saved steps of the hotspot job.
HOTSPOT_STEPS = ("filtered", "counts", "top")


def valid_slots(slots: DataFrame) -> DataFrame:
    """Distinct slots with a weekday in 1-7 and an hour in 0-23."""
    ok = F.col("dow").between(1, 7) & F.col("hour").between(0, 23)
    return slots.where(ok).select("slot_set", "dow", "hour").distinct()


def slot_weekdays(slots: DataFrame, slot_set: str) -> DataFrame:
    """Distinct valid weekdays of one set; hours are ignored (at most seven rows)."""
    return slots.where((F.col("slot_set") == slot_set) & F.col("dow").between(1, 7)).select("dow").distinct()


def _timed_trips(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    lines = tables.trip_lines(spark, tables_dir, *sorted(set(keep) | {"line_id", "line"}))
    return trip_records(lines, keep=keep, columns=(*TIME_COLUMNS, "cell")).where(F.col("pickup_ts").isNotNull())


def slot_day_trips(spark: SparkSession, tables_dir: str, slot_set: str = LATE_SATURDAY, keep=("line_id",)) -> DataFrame:
    """Trips on the weekdays of a slot set, whatever their hour."""
    days = slot_weekdays(tables.time_slots(spark, tables_dir), slot_set)
    return _timed_trips(spark, tables_dir, keep).join(F.broadcast(days), "dow", "left_semi")


def slot_filtered_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of trips on the late-Saturday slot set's weekdays."""
    return slot_day_trips(spark, tables_dir, keep=("line_id", "line")).select("line_id", "line")


def slot_hotspots_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` distinct cell counts among trips on the slot set's weekdays, ties collapsed."""
    counts = count_by(slot_day_trips(spark, tables_dir).where(F.col("cell").isNotNull()), "cell")
    return top_distinct_counts(counts, "cell", k)


def run_slot_hotspots(
    spark: SparkSession, trip_files: str | list[str], slots: DataFrame, out_dir: str, slot_set: str = LATE_SATURDAY, k: int = 5,
    strict: bool = False,
) -> None:
    """Hotspots of a slot set's weekdays from trip CSV files, folders or patterns, in three saved steps.

    ``out_dir``/filtered gets the selected lines unchanged; /counts, made from
    these, ``cell TAB n`` for every cell; /top, made from the counts, the ``k``
    greatest distinct counts in ascending order. A ``strict`` run fails on a line
    without a pickup field, and on a selected trip whose drop-off can't be read.
    """
    filtered, saved_counts, top = (f"{out_dir.rstrip('/')}/{step}" for step in HOTSPOT_STEPS)
    lines = scan_lines(spark, trip_files)
    if strict:
        lines = with_dropoff_fault(lines).where(or_fail(unsplit())).select("line")
    trips = trip_records(lines, keep=("line",), columns=TIME_COLUMNS).where(F.col("pickup_ts").isNotNull())
    write_lines(trips.join(F.broadcast(slot_weekdays(slots, slot_set)), "dow", "left_semi"), filtered)
    selected = scan_lines(spark, filtered)
    if strict:
        selected = with_dropoff_fault(selected).where(or_fail(F.col("fault"))).select("line")
    trips = trip_records(selected, keep=(), columns=("cell",))
    write_tab_lines(count_by(trips.where(F.col("cell").isNotNull()), "cell"), saved_counts, ["cell", "n"])
    best = top_distinct_counts(scan_counts(spark, saved_counts, "cell"), "cell", k)
    write_tab_lines(best.coalesce(1), top, ["cell", "n"], order_by=["n"])


def _exact_slot_trips(spark: SparkSession, tables_dir: str, slots: DataFrame) -> DataFrame:
    trips = _timed_trips(spark, tables_dir).where(F.col("cell").isNotNull())
    return trips.join(F.broadcast(slots.select("dow", F.col("hour").alias("hour24"))), ["dow", "hour24"], "left_semi")


def slot_hotspots_exact_query(spark: SparkSession, tables_dir: str, slot_set: str = LATE_SATURDAY, k: int = 5) -> DataFrame:
    """Top ``k`` cells among trips whose weekday and hour both match a slot; ties to the smaller cell."""
    slots = valid_slots(tables.time_slots(spark, tables_dir)).where(F.col("slot_set") == slot_set)
    counts = count_by(_exact_slot_trips(spark, tables_dir, slots), "cell")
    ranked = top_k(counts, [F.col("n").desc(), F.col("cell")], k)
    # Numbering the at most k rows left after the top-k needs no partitioning.
    by_rank = Window.orderBy(F.col("n").desc(), F.col("cell"))
    return ranked.select(F.row_number().over(by_rank).cast("int").alias("rank"), "cell", "n")


def slot_trip_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in each valid slot of every set; empty slots count 0. A week has 168 slots, so their counts are broadcast."""
    slots = valid_slots(tables.time_slots(spark, tables_dir))
    per_slot = count_by(_timed_trips(spark, tables_dir).select("dow", F.col("hour24").alias("hour")), "dow", "hour")
    joined = slots.join(F.broadcast(per_slot), ["dow", "hour"], "left")
    return joined.select("slot_set", "dow", "hour", F.coalesce("n", F.lit(0)).alias("n"))


def slot_hotspots_per_set_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each slot set, the top ``k`` cells among trips in its exact slots."""
    slots = valid_slots(tables.time_slots(spark, tables_dir))
    trips = _timed_trips(spark, tables_dir).where(F.col("cell").isNotNull())
    per_slot_cell = count_by(trips.select("dow", F.col("hour24").alias("hour"), "cell"), "dow", "hour", "cell")
    in_sets = per_slot_cell.join(slots, ["dow", "hour"])
    per_set = in_sets.groupBy("slot_set", "cell").agg(F.sum("n").alias("n"))
    top = top_k_per_group(per_set, ["slot_set"], [F.col("n").desc(), F.col("cell")], k)
    return top.select("slot_set", F.col("rank").cast("int"), "cell", "n")


def slot_filter_acceptance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the 7 x 24 slots each set's Bloom filter (keyed on weekday and hour) accepts."""
    slots = valid_slots(tables.time_slots(spark, tables_dir))
    keys = [F.col("dow").cast("int"), F.col("hour").cast("int")]
    bloom = build_bloom(slots, keys, SLOT_FILTER_KEYS, SLOT_FILTER_FPP, group_cols=["slot_set"])
    grid = (
        tables.time_slots(spark, tables_dir).select("slot_set").distinct()
        .select("slot_set", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("dow"))
        .select("slot_set", "dow", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    accepted = bloom_probe(grid, bloom, keys)
    members = slots.withColumn("member", F.lit(True))
    return accepted.join(members, ["slot_set", "dow", "hour"], "left").select(
        "slot_set", "dow", "hour", F.coalesce("member", F.lit(False)).alias("member")
    )


# --- check SQL (DuckDB) ----------------------------------------------------

_TIMED = TRIP_PARTS_CTE.rstrip() + """,
timed AS (SELECT * FROM records WHERE pickup_ts IS NOT NULL),
late_days AS (SELECT DISTINCT dow FROM time_slots WHERE slot_set = 'late_saturday' AND dow BETWEEN 1 AND 7),
valid AS (SELECT DISTINCT slot_set, dow, hour FROM time_slots WHERE dow BETWEEN 1 AND 7 AND hour BETWEEN 0 AND 23)
"""

SLOT_FILTERED_LINES_SQL = _TIMED + "SELECT line_id, line FROM timed WHERE dow IN (SELECT dow FROM late_days)"

SLOT_HOTSPOTS_SQL = _TIMED + """
, c AS (SELECT cell, count(*) AS n FROM timed WHERE cell IS NOT NULL AND dow IN (SELECT dow FROM late_days) GROUP BY cell)
SELECT max(cell) AS cell, n FROM c GROUP BY n ORDER BY n DESC LIMIT 5
"""

SLOT_HOTSPOTS_EXACT_SQL = _TIMED + """
, c AS (SELECT t.cell, count(*) AS n FROM timed t JOIN valid v ON v.slot_set = 'late_saturday' AND v.dow = t.dow AND v.hour = t.hour24
        WHERE t.cell IS NOT NULL GROUP BY t.cell)
SELECT CAST(row_number() OVER (ORDER BY n DESC, cell) AS INTEGER) AS rank, cell, n FROM c ORDER BY n DESC, cell LIMIT 5
"""

SLOT_TRIP_COUNTS_SQL = _TIMED + """
SELECT v.slot_set, v.dow, v.hour, count(t.line_id) AS n FROM valid v LEFT JOIN timed t ON t.dow = v.dow AND t.hour24 = v.hour
GROUP BY 1, 2, 3
"""

SLOT_HOTSPOTS_PER_SET_SQL = _TIMED + """
, c AS (SELECT v.slot_set, t.cell, count(*) AS n FROM timed t JOIN valid v ON v.dow = t.dow AND v.hour = t.hour24
        WHERE t.cell IS NOT NULL GROUP BY 1, 2),
r AS (SELECT slot_set, CAST(row_number() OVER (PARTITION BY slot_set ORDER BY n DESC, cell) AS INTEGER) AS rank, cell, n FROM c)
SELECT * FROM r WHERE rank <= 5
"""
