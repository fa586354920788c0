from __future__ import annotations

import math
import random

from tests.oracle import assert_same, data_dir
from tripflow.plans import places


def metres(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_trips_at_larger_scale(spark):
    tables_dir = data_dir("sf0.01")
    assert_same(places.trip_nearest_place_query(spark, tables_dir), places.TRIP_NEAREST_PLACE_SQL, tables_dir)
