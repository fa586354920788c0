"""Approximate and structural queries checked against brute-force versions on the small tables."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir, duck_rows
from tripflow.operators.sketches import heavy_hitters
from tripflow.plans import file_join, hotspots, places, qa, sketches, trip_counts
from tripflow.plans.trip_sql import TRIP_PARTS_CTE


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def _cell_counts(spark, tables_dir):
    return {r.cell: r.n for r in trip_counts.trips_per_cell_query(spark, tables_dir).collect()}


def test_approx_distinct_cells_within_error(spark, tables_dir):
    got = {r.pickup_date: r.approx_cells for r in sketches.approx_distinct_cells_per_day_query(spark, tables_dir).collect()}
    _, exact = duck_rows(sketches.APPROX_DISTINCT_CELLS_PER_DAY_EXACT_SQL, tables_dir)
    assert set(got) == {d for d, _ in exact}
    errors = [abs(got[d] - n) / n for d, n in exact]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.05


def test_heavy_hitters_bounds(spark, tables_dir):
    counts = _cell_counts(spark, tables_dir)
    total = sum(counts.values())
    got = {r.cell: r.est_n for r in sketches.heavy_hitter_cells_query(spark, tables_dir).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    for cell, est in got.items():
        assert counts[cell] >= 0.009 * total
        assert abs(est - counts[cell]) <= 0.001 * total


def test_heavy_hitters_stay_in_spark(spark):
    keys = F.when(F.col("id") < 300, F.lit("a")).when(F.col("id") < 900, F.concat(F.lit("b"), F.col("id")))
    found = heavy_hitters(spark.range(1000).select(keys.alias("k")), "k", 0.1, 1000)
    assert [tuple(r) for r in found.collect()] == [("a", 300)]
    assert "InPandas" not in found._jdf.queryExecution().toString()
    assert heavy_hitters(spark.range(0).select(keys.alias("k")), "k", 0.1, 1000).count() == 0


def test_hotspot_regions_match_union_find(spark, tables_dir):
    counts = _cell_counts(spark, tables_dir)
    total = sum(counts.values())
    import re

    busy = {c: n for c, n in counts.items() if n >= 0.0005 * total and re.fullmatch(r"\d{2}\.\d{4},-\d{2}\.\d{3}", c)}
    pos = {c: (int(c.split(",")[0].replace(".", "")), int(c.split(",")[1].replace(".", ""))) for c in busy}
    at = {v: c for c, v in pos.items()}
    parent = {c: c for c in busy}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c, (a, b) in pos.items():
        for other in ((a + 1, b), (a - 1, b), (a, b + 1), (a, b - 1)):
            if other in at:
                ra, rb = find(c), find(at[other])
                if ra != rb:
                    parent[ra] = rb
    groups = {}
    for c in busy:
        groups.setdefault(find(c), []).append(c)
    expected = {}
    for members in groups.values():
        for c in members:
            expected[c] = (min(members), len(members), sum(busy[m] for m in members))
    got = {r.cell: (r.region, r.region_cells, r.region_trips) for r in sketches.hotspot_regions_query(spark, tables_dir).collect()}
    assert got == expected


def test_bloom_filtered_trips_by_place(spark, tables_dir):
    cells = {r.cell for r in places.place_cells_query(spark, tables_dir).collect()}
    sql = TRIP_PARTS_CTE + "SELECT line_id, cell FROM records WHERE cell IS NOT NULL"
    _, rows = duck_rows(sql, tables_dir)
    got = {r.line_id: r.cell for r in sketches.bloom_filtered_trips_by_place_query(spark, tables_dir).collect()}
    must = {lid for lid, c in rows if c in cells}
    assert must <= set(got)
    all_cells = {c for _, c in rows}
    accepted_others = {c for c in got.values() if c not in cells}
    assert len(accepted_others) <= 0.1 * max(1, len(all_cells - cells))
    by_cell = {}
    for lid, c in rows:
        by_cell.setdefault(c, set()).add(lid)
    for c in accepted_others:
        assert by_cell[c] <= set(got)


def test_bloom_filtered_comments(spark, tables_dir):
    keyed = {(r.side, r.line_id): r.key for r in file_join.keyed_lines_query(spark, tables_dir).collect()}
    user_keys = {k for (side, _), k in keyed.items() if side == "left"}
    comment_keys = {lid: k for (side, lid), k in keyed.items() if side == "right"}
    got = {r.line_id for r in file_join.bloom_filtered_comments_query(spark, tables_dir).collect()}
    assert {lid for lid, k in comment_keys.items() if k in user_keys} <= got
    outside = {k for k in comment_keys.values() if k not in user_keys}
    accepted = {comment_keys[lid] for lid in got} - user_keys
    assert len(accepted) <= 0.1 * max(1, len(outside))
    for lid, k in comment_keys.items():
        if k in accepted:
            assert lid in got


def test_slot_filter_acceptance(spark, tables_dir):
    _, slots = duck_rows("SELECT DISTINCT slot_set, dow, hour FROM time_slots WHERE dow BETWEEN 1 AND 7 AND hour BETWEEN 0 AND 23", tables_dir)
    _, sets = duck_rows("SELECT DISTINCT slot_set FROM time_slots", tables_dir)
    members = set(slots)
    got = {(r.slot_set, r.dow, r.hour): r.member for r in hotspots.slot_filter_acceptance_query(spark, tables_dir).collect()}
    assert members <= set(got)
    for key, member in got.items():
        assert member == (key in members)
    for (name,) in sets:
        n_members = sum(1 for s in members if s[0] == name)
        false_pos = sum(1 for k, m in got.items() if k[0] == name and not m)
        assert false_pos <= -(-(168 - n_members) // 10)


def test_qa_records_match_python_csv(spark, tables_dir):
    _, rows = duck_rows("SELECT line_id, file, line FROM qa_lines", tables_dir)
    blank = "".join(chr(c) for c in range(33))
    expected, rejects = {}, {}
    for line_id, _file, line in rows:
        if line is None:
            continue
        fields = next(csv.reader([line])) if line else [""]
        if len(fields) != 12:
            rejects[line_id] = "field_count"
            continue
        values, bad = [], False
        for i, v in enumerate(fields):
            if i == 5:
                values.append(v)
                continue
            t = v.strip(blank)
            try:
                values.append(int(t) if t else None)
            except ValueError:
                bad = True
        if bad:
            rejects[line_id] = "bad_number"
        else:
            expected[line_id] = tuple(values)
    got = {r[0]: tuple(r[2:]) for r in qa.qa_records_query(spark, tables_dir).collect()}
    assert got == expected
    assert {r.line_id: r.reason for r in qa.qa_line_rejects_query(spark, tables_dir).collect()} == rejects
    pairs = qa.qa_join_by_question_query(spark, tables_dir).collect()
    files = {lid: f for lid, f, _ in rows}
    for p in pairs:
        assert files[p.left_line_id].startswith("qa_dump_a") and files[p.right_line_id].startswith("qa_dump_b")
