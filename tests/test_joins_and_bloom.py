"""Join laws, Bloom filter guarantees and ranking ties on small hand-made tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators.aggregate import count_by, top_distinct_counts
from tripflow.functions.time import wall_clock_hour
from tripflow.operators.bloom import bloom_probe, bloom_size, build_bloom
from tripflow.operators.qa import quoted_fields
from tripflow.operators.joins import join_keyed, key_faults, keyed

# Made-up keyed lines: many-to-many keys, an empty key, a padded key, no-tab lines.
LEFT = ["1\ta", "1\tb", "2\tc", "\tempty", " 3\tpadded", "solo", "4\td"]
RIGHT = ["1\tx", "1\ty", "1\tz", "\tempty-r", "3\tnot-padded", "solo", "5\tq"]


@pytest.fixture(scope="module")
def sides(spark):
    left = keyed(spark.createDataFrame([(i, v) for i, v in enumerate(LEFT)], "line_id bigint, line string"))
    right = keyed(spark.createDataFrame([(i, v) for i, v in enumerate(RIGHT)], "line_id bigint, line string"))
    return left, right


def _order(p):
    return (p[0] or "", p[1] or "", p[0] is None, p[1] is None)


def _pairs(df):
    return sorted(((r.left_line, r.right_line) for r in df.collect()), key=_order)


def test_inner_is_m_times_n(sides):
    left, right = sides
    inner = _pairs(join_keyed(left, right, "inner"))
    assert len(inner) == 2 * 3 + 1 + 1
    assert ("\tempty", "\tempty-r") in inner


def test_full_outer_is_inner_plus_symmetric_anti(sides):
    left, right = sides
    full = _pairs(join_keyed(left, right, "FullOuter"))
    assert full == sorted(_pairs(join_keyed(left, right, "inner")) + _pairs(join_keyed(left, right, "anti")), key=_order)
    anti = _pairs(join_keyed(left, right, "anti"))
    assert (" 3\tpadded", None) in anti and (None, "3\tnot-padded") in anti
    assert ("2\tc", None) in anti and (None, "5\tq") in anti
    left_outer = _pairs(join_keyed(left, right, "leftouter"))
    assert len(left_outer) == len(_pairs(join_keyed(left, right, "inner"))) + 3


def test_a_key_with_many_pairs_is_spread_and_complete(spark):
    """Lines made up for the test: one key with 3000 x 2000 pairs, some of them exact copies, beside ordinary keys."""
    left = [f"\t{i // 2}" for i in range(3000)] + LEFT[:3] + LEFT[4:]
    right = [f"\t{i // 4}" for i in range(2000)] + RIGHT[:3] + RIGHT[4:]
    lft, rgt = (keyed(spark.createDataFrame([(line,) for line in lines], "line string")) for lines in (left, right))
    for how in ("fullouter", "inner", "leftouter", "rightouter"):
        joined = join_keyed(lft, rgt, how)
        assert _pairs(joined.where("key != ''")) == _pairs(join_keyed(lft.where("key != ''"), rgt.where("key != ''"), how))
        pairs = joined.where("key = ''").groupBy("left_line", "right_line").count().groupBy("count").count().collect()
        assert [tuple(r) for r in pairs] == [(2 * 4, 1500 * 500)]
        assert joined.where("key = ''").select(F.spark_partition_id()).distinct().count() > 1


def test_pairs_of_long_lines_are_stored_compactly(spark, tmp_path):
    """Lines made up for the test: 1200 x 1000 pairs of lines with 1000 characters that don't repeat."""
    rng = random.Random(5)
    sides = [keyed(spark.createDataFrame([(f"k\t{rng.randbytes(500).hex()}",) for _ in range(n)], "line string")) for n in (1200, 1000)]
    for how in ("inner", "leftouter", "rightouter"):
        out = tmp_path / how
        join_keyed(*sides, how).select("left_line", "right_line").write.parquet(str(out))
        assert spark.read.parquet(str(out)).count() == 1200 * 1000
        assert sum(f.stat().st_size for f in out.glob("*.parquet")) < 10 * 1200 * 1000


def test_unknown_join_type_raises(sides):
    with pytest.raises(ValueError):
        join_keyed(*sides, how="semi")


def test_key_faults(spark):
    lines = spark.createDataFrame(
        [(1, ""), (2, "nokey"), (3, "\tx"), (4, " 7\tx"), (5, "7\r\tx"), (6, "7\tx")], "line_id bigint, line string"
    )
    got = {r.line_id: r.reason for r in key_faults(lines, "left").collect()}
    assert got == {1: "empty_line", 2: "no_tab", 3: "empty_key", 4: "padded_key", 5: "padded_key"}


def test_bloom_size_matches_classic_formula():
    assert bloom_size(500, 0.1) == (2397, 3)


def test_bloom_has_no_false_negatives_and_bounded_false_positives(spark):
    members = spark.range(0, 2000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    others = spark.range(100000, 110000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    bloom = build_bloom(members, ["key"], 2000, 0.05)
    assert bloom_probe(members, bloom, ["key"]).count() == 2000
    false_pos = bloom_probe(others, bloom, ["key"]).count()
    assert false_pos <= 0.1 * 10000


def test_grouped_bloom_keeps_groups_apart(spark):
    keys = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], "g string, dow int, hour int")
    bloom = build_bloom(keys, ["dow", "hour"], 500, 0.1, group_cols=["g"])
    probe = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 2, 2), ("b", 1, 1)], "g string, dow int, hour int")
    got = {(r.g, r.dow) for r in bloom_probe(probe, bloom, ["dow", "hour"]).collect()}
    assert {("a", 1), ("b", 2)} <= got


def test_top_distinct_counts_collapse_ties_to_greatest_key(spark):
    counts = spark.createDataFrame(
        [("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 2), ("f", 1), ("g", 1)], "cell string, n bigint"
    )
    got = [(r.cell, r.n) for r in top_distinct_counts(counts, "cell", 5).collect()]
    assert sorted(got) == [("b", 5), ("c", 4), ("d", 3), ("e", 2), ("g", 1)]


def test_count_by_counts_repeats(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",)], "k string")
    assert sorted(tuple(r) for r in count_by(df, "k").collect()) == [("x", 2), ("y", 1)]


def test_quoted_fields_read_quotes_from_the_left(spark):
    """Lines made up for the test, with stray and very many quotes."""
    lines = ['1,"a,b",2', 'x,y"', '"a ""b, c"" d",e', ",,", "", '"' * 40000 + ",z"]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", quoted_fields(F.col("line")).alias("f"))
    got = {r.i: r.f for r in rows.collect()}
    assert [got[i] for i in range(5)] == [["1", '"a,b"', "2"], ["x", 'y"'], ['"a ""b, c"" d"', "e"], ["", "", ""], [""]]
    assert got[5] == ['"' * 40000, "z"]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = F.lit("2016-03-13 02:30:15.25").cast("timestamp_ntz")
        assert spark.range(1).select(wall_clock_hour(ts).cast("string")).first()[0] == "2016-03-13 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
