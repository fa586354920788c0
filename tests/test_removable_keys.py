from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import data_dir
from tripflow.operators.bloom import bloom_probe, removable_keys
from tripflow.plans import users
from tripflow.sources import tables


def held(keys, probes):
    return {r.id for r in bloom_probe(probes, keys.as_bloom(), ["id"]).collect()}


def test_keys_that_remain_are_always_found(spark):
    ids = spark.range(3000)
    odd_ones = removable_keys(spark, 2000, 0.01).added(ids.where("id < 2000 and id % 2 = 1"), ["id"])
    all_keys = odd_ones.merged(removable_keys(spark, 2000, 0.01).added(ids.where("id < 2000 and id % 2 = 0"), ["id"]))
    assert set(range(2000)) <= held(all_keys, ids) and len(held(all_keys, ids)) < 2050
    left = held(all_keys.removed(ids.where("id < 1500"), ["id"]), ids)
    assert set(range(1500, 2000)) <= left and len(left) < 550
    assert not held(all_keys.removed(ids.where("id < 2000"), ["id"]), ids)


def test_repeated_and_missing_keys(spark):
    twice = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    keys = removable_keys(spark, 10, 0.001).added(twice, ["id"]).removed(spark.range(1, 3), ["id"])
    assert held(keys, twice) == {1}
    with pytest.raises(ValueError):
        keys.merged(removable_keys(spark, 10_000, 0.001))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_comments_of_active_users(spark, scale):
    known = {r.user_id: r.last_seen for r in users.latest_user_records_query(spark, data_dir(scale)).collect()}
    since = max(known.values()) - dt.timedelta(days=users.ACTIVE_DAYS)
    got = {r.line_id for r in users.removable_key_filter_query(spark, data_dir(scale)).collect()}
    by_user = {}
    for r in tables.comment_lines(spark, data_dir(scale)).collect():
        user = r.line.split("\t")[0].strip()
        by_user[r.line_id] = int(user) if user.isascii() and user.isdigit() else None
    active = {line for line, user in by_user.items() if user in known and known[user] >= since}
    others = {line for line, user in by_user.items() if user not in known or known[user] < since}
    assert active and active <= got and len(got & others) <= 0.05 * len(others)
