from __future__ import annotations

from pyspark.sql import functions as F

from tripflow.llm import keysets


def test_every_key_passes_and_few_others_do(spark):
    rows = spark.range(-5000, 5000).select("id", F.xxhash64("id").alias("_key")).union(spark.createDataFrame([(7000, None)], "id long, _key long"))
    keys = rows.where("id % 10 = 0").select("_key")
    passed = {r.id for r in keysets.perhaps_among(rows, keys).collect()}
    assert set(range(-5000, 5000, 10)) <= passed and len(passed) < 1010
    assert {r.id for r in keysets.surely_not_among(rows, keys).collect()} == {*range(-5000, 5000), 7000} - passed
    assert keysets.perhaps_among(rows, keys.limit(0)).count() == 0
