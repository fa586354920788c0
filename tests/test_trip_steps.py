"""The separate parser steps compose to the fused trip records."""

from __future__ import annotations

from tests.oracle import data_dir
from tripflow.operators import trip_steps as s
from tripflow.operators.trips import trip_fields, trip_records
from tripflow.sources import tables


def test_steps_compose_to_records(spark):
    lines = tables.trip_lines(spark, data_dir("sf0.001"))
    stepped = (
        trip_fields(lines)
        .transform(s.filter_min_fields)
        .transform(s.filter_headers)
        .transform(s.with_pickup_ts)
        .transform(s.with_time_parts)
        .transform(s.with_grid_cell)
        .transform(s.with_amount)
        .select("line_id", "pickup_ts", "dow", "hour12", "hour24", "cell", "amount")
    )
    fused = trip_records(lines)
    assert sorted(map(tuple, stepped.collect())) == sorted(map(tuple, fused.collect()))


def test_cell_and_weekday_filters(spark):
    lines = tables.trip_lines(spark, data_dir("sf0.001"))
    trips = trip_fields(lines).transform(s.filter_min_fields).transform(s.filter_headers)
    trips = trips.transform(s.filter_has_timestamp).transform(s.filter_valid_coords)
    trips = trips.transform(s.with_pickup_ts).transform(s.with_time_parts).transform(s.with_grid_cell)
    in_cell = s.filter_cell(trips, "40.758", "-73.985")
    assert in_cell.count() > 0
    assert {r.cell for r in in_cell.select("cell").distinct().collect()} == {"40.7580,-73.985"}
    saturday = s.filter_weekday(trips, 7)
    assert {r.dow for r in saturday.select("dow").distinct().collect()} == {7}
