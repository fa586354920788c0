"""What the jobs save, read back line by line, and where strict runs fail."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tripflow.plans import file_join, hotspots, places, qa, trip_counts, trip_reports
from tripflow.runtime import new_work_dir
from tripflow.sources import tables
from tripflow.sources.text import scan_lines

TRIP = "1,2016-01-02 21:15:00,2016-01-02 21:30:00,1,2.5,-73.9,40.7,1,N,-73.985000,40.758000,1,1,0,0,0,0,0,9.5"


def parts(path):
    """Lines of all part files in name order."""
    path = path.removeprefix("file:")
    names = sorted(name for name in os.listdir(path) if name.startswith("part-"))
    return [line for name in names for line in open(os.path.join(path, name), encoding="utf-8").read().splitlines()]


def test_place_profiles_are_saved_by_place_and_hour(spark):
    tables_dir, out = data_dir("sf0.001"), new_work_dir(spark, "profiles")
    places.run_place_hourly_profile(spark, tables_dir, out)
    want = {}
    for r in places.place_hourly_profile_query(spark, tables_dir).collect():
        want.setdefault(r.place, []).append((r.hour, r.n))
    folders = [d for d in os.listdir(out.removeprefix("file:")) if d.startswith("place=")]
    assert len(folders) == len(want) > 0
    for place, rows in want.items():
        saved = spark.read.text(out).where(F.col("place") == place).collect()
        assert sorted(r.value for r in saved) == sorted(f"{hour}\t{n}" for hour, n in rows)
    first = parts(f"{out}/{folders[0]}")
    assert [int(line.split("\t")[0]) for line in first] == sorted(int(line.split("\t")[0]) for line in first)


@pytest.mark.parametrize("run,query", [
    (trip_counts.run_trip_rejects, trip_counts.trip_rejects_query),
    (trip_counts.run_trip_records, trip_counts.trip_records_query),
    (places.run_geocode_reply_rejects, places.geocode_reply_rejects_query),
    (qa.run_qa_line_rejects, qa.qa_line_rejects_query),
])
def test_saved_tables_hold_every_row(spark, run, query):
    tables_dir, out = data_dir("odd"), new_work_dir(spark, "saved")
    run(spark, tables_dir, out)
    want = query(spark, tables_dir)
    saved = spark.read.parquet(out)
    assert saved.columns == want.columns
    assert Counter(map(tuple, saved.collect())) == Counter(map(tuple, want.collect()))
    with pytest.raises(Exception, match="already exists"):
        run(spark, tables_dir, out)


def test_distinct_lines_are_saved_once(spark):
    tables_dir, out = data_dir("odd"), new_work_dir(spark, "distinct-lines")
    trip_counts.run_trip_lines_dedup(spark, tables_dir, out)
    want = Counter(r.line.rstrip("\r") for r in trip_counts.trip_lines_dedup_query(spark, tables_dir).collect())
    assert Counter(r.line for r in scan_lines(spark, out).collect()) == want


def test_reports_are_in_order_and_never_overwritten(spark, tmp_path):
    """Trips of two made-up files at several hours of one Saturday."""
    for name, hours in (("a.csv", (9, 10, 10)), ("b.csv", (21, 22))):
        (tmp_path / name).write_text("".join(TRIP.replace(" 21:15", f" {hour:02}:15") + "\r\n" for hour in hours))
    reply = '{"results":[{"geometry":{"location":{"lat":40.758,"lng":-73.985}}}]}'
    responses = spark.sql(f"select 1L response_id, 'Times\\nSquare' place, timestamp_ntz'2016-01-01 00:00:00' fetched_at, '{reply}' body")
    out = new_work_dir(spark, "reports")
    trip_reports.run_trip_reports(spark, f"{tmp_path}/*.csv", responses, out)
    assert parts(f"{out}/place_hours") == ["times square\t9\t2", "times square\t10\t3"]
    assert parts(f"{out}/peak_day") == ["7\t5"]
    assert parts(f"{out}/peak_hours") == ["10\t3", "9\t2"]
    assert parts(f"{out}/cells") == ["40.7580,-73.985\t5"]
    with pytest.raises(Exception, match="already exists"):
        trip_reports.run_trip_reports(spark, f"{tmp_path}/*.csv", responses, out)


@pytest.mark.parametrize("bad,stops", [
    ("x", {"few_fields"}), (TRIP[:60], {"no_dropoff"}), (TRIP.replace("40.758000", "40.7     "), {"bad_dropoff"}),
    (TRIP.replace("2016-01-02 21:15", "2016-13-02 21:15"), {"bad_pickup"}), (TRIP.replace("40.758000", "0"), set()),
])
def test_strict_jobs_fail_where_the_report_says(spark, tmp_path, bad, stops):
    """A made-up faulty line after a good one."""
    (tmp_path / "trips.csv").write_text(f"{TRIP}\n{bad}\n")
    tables_dir = data_dir("sf0.001")
    slots, responses = tables.time_slots(spark, tables_dir), tables.geocode_responses(spark, tables_dir)
    cells = places.place_cells_query(spark, tables_dir).union(spark.sql("select 'plaza', 1L, '', '', '40.7580,-73.985'"))
    lines = scan_lines(spark, str(tmp_path)).select(
        "line", F.lit("f").alias("file"), F.when(F.col("line") == TRIP, 1).otherwise(2).alias("line_no"), F.lit(0).alias("line_id")
    )
    reasons = {r.job: r.reason for r in trip_reports.strict_stops(lines, cells, hotspots.slot_weekdays(slots, "late_saturday")).collect()}
    assert {r for r in reasons.values() if r} == stops

    def run_places():
        trip_reports.checked(scan_lines(spark, str(tmp_path)), cells).write.format("noop").mode("overwrite").save()

    def run_hotspots():
        hotspots.run_slot_hotspots(spark, str(tmp_path), slots, new_work_dir(spark, "strict"), strict=True)

    for job, run in (("place_hours", run_places), ("hotspots", run_hotspots)):
        if reasons[job]:
            with pytest.raises(Exception, match=reasons[job]):
                run()
        else:
            run()


@pytest.mark.parametrize("how,want", [
    ("inner", ["7\tAda\t{0}"]), ("leftouter", ["7\tAda\t{0}", "8\tBo\t"]), ("rightouter", ["7\tAda\t{0}", "\t{1}"]),
    ("fullouter", ["7\tAda\t{0}", "8\tBo\t", "\t{1}"]), ("anti", ["8\tBo\t", "\t{1}"]),
])
def test_quoted_csv_joins_by_a_column(spark, tmp_path, how, want):
    """Made-up questions: one by user 7 with a comma in its tags, one without an asker, and a cut line."""
    questions = ['"1",2, 07 ,3,4,"x,y",5,6,,,,', '"2",2,,3,4,"",5,6,,,,', '"3",2,8']
    (tmp_path / "users.txt").write_text("7\tAda\n8\tBo\n")
    (tmp_path / "questions.csv").write_text("\n".join(questions) + "\n")
    out = new_work_dir(spark, "csv-join")
    file_join.run_csv_join(spark, f"{tmp_path}/users.txt", f"{tmp_path}/questions.csv", out, how)
    assert sorted(parts(out)) == sorted(line.format(*questions) for line in want)
