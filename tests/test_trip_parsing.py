"""Trip line parsing and quarantine rules on hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators.trips import trip_fields, trip_records, trip_rejects, with_trip_parts

GOOD = "1,2016-01-06 21:00:00,x,1,2.5,0,0,1,N,-73.985512,40.758012,1,0,0,0,0,0,0,9.5"

# Made-up trip lines covering each way a raw line can be malformed.
EDGE = [
    (1, "blank", ""),
    (2, "three_fields", "1,2016-01-06 21:00:00,x"),
    (3, "trailing_commas", "1,2016-01-06 21:00:00,x,1,2.5,,,,"),
    (4, "header", "a,pickup,c,d, trip_distance ,f,g,h,i,longitude_,latitude_,l,m,n,o,p,q,r,total"),
    (5, "seven_fields", "1,2016-01-06 21:00:00,x,1,2.5,0,0"),
    (6, "bad_amount", "1,2016-01-06 21:00:00,x,1,2.5,0,0,1,N,-73.985512,40.758012,1,0,0,0,0,0,0,free"),
    (7, "empty_ts", "1,,x,1,2.5,0,0,1,N,-73.985512,40.758012,1,0,0,0,0,0,0,9.5"),
    (8, "bad_ts", "1,garbage,x,1,2.5,0,0,1,N,-73.985512,40.758012,1,0,0,0,0,0,0,9.5"),
    (9, "short_lat", "1,2016-01-06 21:00:00,x,1,2.5,0,0,1,N,-73.985512,40.75801,1,0,0,0,0,0,0,9.5"),
    (10, "slash_noon", "1, 2016/01/06 12:00:00 ,x,1,2.5,0,0,1,N,-73.985999,40.758099,1,0,0,0,0,0,0,9.5"),
    (11, "only_commas", ",,,,"),
    (12, "good", GOOD),
    (13, "cr_end", GOOD + "\r"),
    (14, "feb30", GOOD.replace("2016-01-06", "2016-02-30")),
    (15, "month_first", GOOD.replace("2016-01-06", "01/06/2016")),
    (16, "upper_header", "a,b,c,d,TRIP_DISTANCE,f,g,h,i,-73.985512,40.758012"),
    (17, "padded_coords", GOOD.replace("-73.985512,40.758012", "  -73.98551,  40.75801")),
    (18, "zero_coords", GOOD.replace("-73.985512,40.758012", "0.0,-0.0")),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, "line_id bigint, file string, line string")


def test_fields_drop_trailing_empty_fields(edge):
    rows = {r.line_id: r for r in trip_fields(edge).collect()}
    assert rows[1].n_fields == 1 and rows[1].f0 == ""
    assert rows[11].n_fields == 0 and rows[11].f0 is None
    assert rows[3].n_fields == 5 and rows[3].f5 is None
    assert rows[13].n_fields == 19 and rows[13].f18 == "9.5\r"


def test_reject_reasons(edge):
    got = {r.line_id: r.reason for r in trip_rejects(edge).collect()}
    assert got == {
        1: "few_fields", 2: "few_fields", 3: "few_fields", 4: "header", 5: "no_dropoff", 6: "bad_amount",
        7: "no_pickup", 8: "bad_pickup", 9: "bad_dropoff", 11: "few_fields", 14: "bad_pickup",
        15: "bad_pickup", 16: "no_pickup", 18: "bad_dropoff",
    }


def test_records(edge):
    rows = {r.line_id: r for r in trip_records(edge).collect()}
    assert set(rows) == {5, 6, 7, 8, 9, 10, 12, 13, 14, 15, 16, 17, 18}
    noon = rows[10]
    assert noon.pickup_ts == dt.datetime(2016, 1, 6, 12, 0, 0)
    assert (noon.dow, noon.hour12, noon.hour24) == (4, 0, 12)
    assert noon.cell == "40.7580,-73.985"
    assert rows[12].hour12 == 9 and rows[12].hour24 == 21 and rows[12].amount == pytest.approx(9.5)
    assert rows[6].amount is None and rows[6].cell == "40.7580,-73.985"
    assert rows[9].cell is None
    assert rows[17].cell == "40.7580,-73.985"
    assert rows[13].amount == pytest.approx(9.5)
    assert rows[5].cell is None and rows[5].amount is None


def test_absent_from_quarantine_iff_complete_record(edge):
    parts = with_trip_parts(edge)
    complete = parts.where("is_record AND pickup_ts IS NOT NULL AND cell IS NOT NULL AND amount IS NOT NULL")
    rejected = parts.where(F.col("reason").isNotNull())
    assert complete.count() + rejected.count() == edge.where(F.col("line").isNotNull()).count()
    assert complete.join(rejected, "line_id").count() == 0


def test_result_does_not_depend_on_session_time_zone(spark, edge):
    before = sorted((r.line_id, r.pickup_ts, r.dow) for r in trip_records(edge).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted((r.line_id, r.pickup_ts, r.dow) for r in trip_records(edge).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
