from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F
from tests.test_nearest import metres
from tripflow.operators.zones import nearest_centre

ENDS = "from_lat double, from_lon double, to_lat double, to_lon double"


def check_flows(trips, flows, n_zones):
    """Every end lies in the zone with the nearest centre, and each zone has one centre. Gives the mean distance from it."""
    centres = {}
    for r in flows:
        assert centres.setdefault(r.from_zone, (r.from_lat, r.from_lon)) == (r.from_lat, r.from_lon)
        assert centres.setdefault(r.to_zone, (r.to_lat, r.to_lon)) == (r.to_lat, r.to_lon)
    assert len(centres) == n_zones
    away, counts = [], Counter()
    for t in trips:
        ends = [min((metres(*end, *centre), zone) for zone, centre in centres.items()) for end in (t[:2], t[2:])]
        away += [distance for distance, _ in ends]
        counts[ends[0][1], ends[1][1]] += 1
    assert counts == {(r.from_zone, r.to_zone): r.n_trips for r in flows}
    return sum(away) / len(away)


def test_nearest_centre_of_many(spark):
    rng = random.Random(6)
    centres = [tuple(rng.uniform(-1, 1) for _ in range(3)) for _ in range(60)]
    centres.append(centres[7])
    places = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(500)] + [list(centres[7])]
    found = spark.createDataFrame([(at,) for at in places], "at array<double>").select("at", nearest_centre(F.col("at"), centres).alias("near"))
    for r in found.collect():
        chord, zone = min((math.dist(r.at, centre), i) for i, centre in enumerate(centres))
        assert r.near.zone == zone and math.isclose(r.near.chord, chord, abs_tol=1e-12)
