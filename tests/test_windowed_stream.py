"""Hourly windows over made-up trip lines that arrive in several batches."""

from __future__ import annotations

import datetime

import pytest

from tripflow.runtime import new_work_dir
from tripflow.streaming import jobs
from tripflow.streaming.sources import trip_line_stream

DAY = datetime.datetime(2016, 3, 13)  # clocks change at 2:00 in New York


def arrival(number, received, pickup, lat="40.758000"):
    at = DAY + datetime.timedelta(hours=received)
    when = pickup if isinstance(pickup, str) else f"{DAY + datetime.timedelta(hours=pickup):%Y-%m-%d %H:%M:%S}"
    line = f"1,{when},x,1,2.5,-73.9,40.7,1,N,-73.985000,{lat},1,1,0,0,0,0,0,9.5"
    return (number, "made-up.csv", number, at, line)


BATCHES = [
    [arrival(1, 1, 0.5), arrival(2, 1, 0.75), arrival(3, 2.9, 2.5), arrival(4, 3, 1.5)],
    [arrival(5, 7, 6.5), arrival(6, 7, 6.6, "40.700000"), arrival(7, 7, "2061-01-01 00:00:00"), arrival(8, 7, 0.9)],
    [arrival(9, 12, 11), arrival(10, 12, 0.1), arrival(11, 12, 10.5)],
    [arrival(12, 40, 39)],
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_counts_are_exact_whatever_dates_a_line_claims(spark, zone):
    """The trip dated 2061 changes nothing.

    Trip 8 still counts: pickups up to 2:30 have arrived, so windows are open from 0:30 on. Trip 10 comes too late.
    """
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        landing, out, checkpoint = (new_work_dir(spark, name) for name in ("landing", "windows", "progress"))
        for batch in BATCHES:
            rows = spark.createDataFrame(batch, "line_id long, file string, line_no long, received_at timestamp_ntz, line string")
            rows.coalesce(1).write.mode("append").parquet(landing)
            jobs.start_windowed_cell_counts(trip_line_stream(spark, landing), out, checkpoint).awaitTermination()
        found = {((r.window_start - DAY).total_seconds() / 3600, r.cell): r.n for r in spark.read.parquet(out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    plaza, south = "40.7580,-73.985", "40.7000,-73.985"
    assert found == {(0, plaza): 3, (1, plaza): 1, (2, plaza): 1, (6, plaza): 1, (6, south): 1, (10, plaza): 1, (11, plaza): 1}

