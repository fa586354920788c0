"""Text sinks and scans: byte-exact round trips, key order, and refusal to overwrite."""

from __future__ import annotations

import os

import pytest

from tripflow.plans import file_join, hotspots, peak, trip_counts
from tripflow.runtime import new_work_dir
from tripflow.sources import tables
from tripflow.sources.sinks import write_lines, write_tab_lines
from tripflow.sources.text import scan_counts, scan_lines, scan_quoted_csv
from tests.oracle import data_dir


def _read_parts(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_cell_counts_round_trip(spark):
    tables_dir = data_dir("sf0.001")
    counts = {r.cell: r.n for r in trip_counts.trips_per_cell_query(spark, tables_dir).collect()}
    back = {r.cell: r.n for r in trip_counts.cell_counts_text_query(spark, tables_dir).collect()}
    assert back == counts


def test_text_files_join_in_key_order(spark, tmp_path):
    left, right = tmp_path / "users.txt", tmp_path / "comments.txt"
    left.write_text("b\tBo\na\tAl\nalone\n")
    right.write_text("c\tnobody\nb\t2\nb\t1\na\t3\n")
    out = new_work_dir(spark, "join-test").removeprefix("file:")
    file_join.run_join_text_files(spark, str(left), str(right), out, "fullouter")
    assert _read_parts(out) == ["a\tAl\ta\t3", "alone\t", "b\tBo\tb\t1", "b\tBo\tb\t2", "\tc\tnobody"]
    with pytest.raises(Exception, match="already exists"):
        file_join.run_join_text_files(spark, str(left), str(right), out, "inner")


def test_join_output_holds_every_pair(spark):
    tables_dir = data_dir("sf0.001")
    out = new_work_dir(spark, "join-test").removeprefix("file:")
    file_join.run_join_files(spark, tables_dir, out, "fullouter")
    lines = _read_parts(out)
    assert len(lines) == file_join.join_files_full_outer_query(spark, tables_dir).count()
    assert any(ln.endswith("\t") for ln in lines)


def test_hotspot_job_saves_each_step(spark):
    tables_dir = data_dir("sf0.001")
    files, out = (new_work_dir(spark, name).removeprefix("file:") for name in ("trips", "hotspots"))
    write_lines(tables.trip_lines(spark, tables_dir), files)
    hotspots.run_slot_hotspots(spark, f"{files}/part-*", tables.time_slots(spark, tables_dir), out)
    selected = [r.line for r in hotspots.slot_filtered_lines_query(spark, tables_dir).collect()]
    assert sorted(_read_parts(f"{out}/filtered")) == sorted(selected)
    top = sorted((r.n, r.cell) for r in hotspots.slot_hotspots_query(spark, tables_dir).collect())
    assert _read_parts(f"{out}/top") == [f"{cell}\t{n}" for n, cell in top]
    assert set(_read_parts(f"{out}/top")) <= set(_read_parts(f"{out}/counts"))
    with pytest.raises(Exception, match="already exists"):
        hotspots.run_slot_hotspots(spark, files, tables.time_slots(spark, tables_dir), out)


def test_peak_day_output_and_strict_run(spark):
    tables_dir = data_dir("sf0.001")
    day, hours = (new_work_dir(spark, name).removeprefix("file:") for name in ("day", "hours"))
    peak.run_peak_day_hours(spark, tables_dir, day, hours)
    expected = peak.peak_day_hours_query(spark, tables_dir).collect()
    assert _read_parts(hours) == [f"{r.hour}\t{r.n}" for r in sorted(expected, key=lambda r: -r.hour)]
    assert [line.split("\t")[0] for line in _read_parts(day)] == [str(expected[0].dow)]
    with pytest.raises(Exception, match="unreadable trip line"):
        peak.run_peak_day_hours(spark, tables_dir, f"{day}-strict", f"{hours}-strict", strict=True)


def test_quoted_csv_keeps_commas_and_quotes(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('1,"a,b"\n2,"say ""hi"""\n3,\n')
    rows = scan_quoted_csv(spark, str(path), "id int, tags string").collect()
    assert [tuple(r) for r in rows] == [(1, "a,b"), (2, 'say "hi"'), (3, None)]


def test_tab_lines_keep_commas_and_nulls(spark):
    out = new_work_dir(spark, "kv-test").removeprefix("file:")
    df = spark.createDataFrame([("40.7,-73.9", 3), (None, 1)], "cell string, n bigint")
    write_tab_lines(df, out, ["cell", "n"], order_by=["n"])
    assert _read_parts(out) == ["\t1", "40.7,-73.9\t3"]
    back = sorted((r.cell, r.n) for r in scan_counts(spark, out, key="cell").collect())
    assert back == [("", 1), ("40.7,-73.9", 3)]
    assert scan_lines(spark, out).count() == 2
