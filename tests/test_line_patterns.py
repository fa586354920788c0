from __future__ import annotations

from tests.oracle import data_dir
from tripflow.operators.line_patterns import with_line_patterns
from tripflow.plans import trip_counts


def trip(pickup="2016-05-09 08:07:53", lat="40.779191", amount="11.80", miles="2.58"):
    """A trip line made up for the test."""
    return f"2,{pickup},2016-05-09 08:17:04,1,{miles},-73.985385,40.779191,1,N,-73.985895,{lat},4,11.00,0.00,0.50,0.00,0.00,0.30,{amount}"


def test_lines_broken_alike_share_a_pattern(spark):
    clean = [trip(amount=f"{i}.50", miles=f"{i % 30}.25") for i in range(2000)]
    month_first = [trip("05/09/2016 08:07:53", amount="1234.50"), trip("12/31/2015 18:00:01")]
    cut = [trip()[:30], trip()[:30].replace("2016", "2015")]
    impossible, words, short_lat = trip("2016-13-01 00:00:00"), "over the bridge, señor", trip(lat="40.77")
    not_amounts = [trip(amount="N/A"), trip(amount="free")]
    faulty = [*month_first, *cut, impossible, words, short_lat, *not_amounts, ""]
    lines = spark.createDataFrame(list(enumerate(clean + faulty)), "line_id long, line string")
    got = {r.line: (r.reason, r.n_fields, r.pattern) for r in with_line_patterns(lines).collect()}
    assert set(got) == set(faulty)
    assert got[month_first[0]] == got[month_first[1]] == ("bad_pickup", 19, "f1=00/00/0000 00:00:00")
    assert got[cut[0]] == got[cut[1]] == ("few_fields", 3, "f2=0000-00-")
    assert got[impossible] == ("bad_pickup", 19, "")
    assert got[words] == ("few_fields", 2, "f0=a, f1= a")
    assert got[short_lat] == ("bad_dropoff", 19, "f10=0.00")
    assert [got[line][2] for line in not_amounts] == ["f18=a/a", "f18=a"]
    assert got[""] == ("few_fields", 1, "f0=")


def test_every_reject_has_one_pattern(spark):
    for scale in ("sf0.001", "odd"):
        patterns = trip_counts.reject_line_patterns_query(spark, data_dir(scale)).collect()
        assert sum(r.n_lines for r in patterns) == trip_counts.trip_rejects_query(spark, data_dir(scale)).count()
        assert len({(r.reason, r.n_fields, r.pattern) for r in patterns}) == len(patterns)
