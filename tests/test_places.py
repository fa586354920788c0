"""Reading places from geocoding replies; all replies are made up for the tests."""

import datetime
import random

import pytest

from tripflow.operators.places import replies_in_force, with_reply_in_force, with_reply_parts

REPLY = '{"results":[{"geometry":{"location":{"lat":%s,"lng":%s}}}],"status":"OK"}'


@pytest.mark.parametrize(
    ("body", "lat", "lon", "reason"),
    [
        (REPLY % ("40.758000", "-73.9850"), "40.758000", "-73.9850", None),
        (REPLY % ("41", '"-73.90"'), "41", "-73.90", None),
        ('{"status":"OK","status":"OK",' + (REPLY % ("1.50", "2.0"))[1:], "1.50", "2.0", None),
        (REPLY % ("1.5", "2.5") + " junk", "1.5", "2.5", "not_json"),
        (REPLY % ("1.5", "2.5") + "] junk", "1.5", "2.5", "not_json"),
        (REPLY % ("1.5", "2.5") + '} {"a":1', "1.5", "2.5", "not_json"),
        (REPLY % ("null", "2.5"), None, "2.5", "no_location"),
        (REPLY % ('"north"', "2.5"), "north", "2.5", "no_location"),
        ('{"results":[{"types":[]}]}', None, None, "no_location"),
        ('{"results":[]}', None, None, "no_results"),
        ('{"results":{"0":1}}', None, None, "no_results"),
        ('{"results":[', None, None, "not_json"),
        ("", None, None, "not_json"),
    ],
)
def test_reply_parts(spark, body, lat, lon, reason):
    rows = spark.createDataFrame([(1, "Plaza", datetime.datetime(2016, 1, 1), body)], "response_id long, place string, fetched_at timestamp, body string")
    row = with_reply_parts(rows).first()
    assert (row.lat, row.lon, row.reason) == (lat, lon, reason)


def test_trips_meet_the_reply_in_force_at_their_time(spark):
    """Three places looked up often, one of them hundreds of times; some replies are fetched together or unusable."""
    rng = random.Random(4)
    start = datetime.datetime(2016, 1, 1)
    moment = lambda: start + datetime.timedelta(minutes=rng.randrange(60 * 24 * 20))
    cells = ["40.7580,-73.985", "40.7000,-74.000"]
    replies = []
    for i in range(400):
        lat, lon = rng.choice([("40.7580", "-73.985"), ("40.7", "-74"), ("null", "1")])
        replies.append((i, rng.choice(["Plaza"] * 20 + [" plaza", "Pier", "Park"]), rng.choice([moment(), start]), REPLY % (lat, lon)))
    trips = [(i, moment() + datetime.timedelta(days=rng.choice([0, 30])), rng.choice(cells)) for i in range(300)]
    want = set()
    for i, at, cell in trips:
        latest = {}
        for reply_id, place, fetched_at, body in replies:
            if fetched_at <= at and "null" not in body:
                found = cells[0] if "40.7580" in body else cells[1]
                place = place.strip().lower()
                latest[place] = max(latest.get(place, (fetched_at, -1, "")), (fetched_at, reply_id, found))
        want |= {(i, place, reply_id) for place, (_, reply_id, found) in latest.items() if found == cell}
    responses = spark.createDataFrame(replies, "response_id long, place string, fetched_at timestamp_ntz, body string")
    rows = spark.createDataFrame(trips, "i long, at timestamp_ntz, cell string")
    got = with_reply_in_force(rows, replies_in_force(responses), "at").select("i", "place", "response_id").collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want
