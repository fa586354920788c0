from __future__ import annotations

import hashlib
import random
import re

from tripflow.llm import contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lower)


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        span = min(10, len(item))
        known = {tuple(item[i : i + span]) for i in range(len(item) - span + 1)} if span else set()
        for i in range(len(doc) - span + 1):
            if tuple(doc[i : i + span]) in known:
                hit |= set(range(i, i + span))
                found.add(str(item_id))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_match_plain_python(spark, tmp_path):
    """Documents with passages of items put in by the test, whole and cut short."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Ab", "cd", "é", "f9", "Ünd", "gh", "ij-k"]) + str(rng.randrange(60)) for _ in range(n))
    items = [(i, text(rng.choice([3, 7, 10, 11, 25]))) for i in range(20)] + [(20, ""), (21, None), (22, "é"), (3, text(30))]
    docs = [(0, None), (1, ""), (2, "é"), (3, items[0][1])]
    for i in range(4, 60):
        item = (items[i % 20][1]).split(" ")
        cut = item[rng.randrange(3) :][: rng.choice([5, 9, 10, 40])]
        docs.append((i, text(rng.randrange(80)) + "  " + " ".join(cut).upper().replace("É", "é").replace("Ü", "Ü") + "," + text(30)))
    docs += docs[-3:]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = contamination.benchmark_contamination_query(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, tuple(r)[1:]) for r in got) == sorted((i, expected(t, items)) for i, t in docs)
    assert sum(r.contaminated for r in got) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 2), (None, None, 3)], "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.drop_contaminated(docs, none).columns == docs.columns
    assert contamination.drop_contaminated(docs, none).count() == 2
    assert contamination.drop_contaminated(docs.limit(0), none).count() == 0
