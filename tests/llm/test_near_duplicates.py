from __future__ import annotations

import random
import re

from tripflow.llm import graph, near_duplicates


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Plain comparison of all pairs."""
    sets = [shingle_set(t) for _, t in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and (shared := len(a & b)) >= 0.8 * (len(a) + len(b) - shared):
                links[i] += 1
                if group[i] != group[j]:
                    old, new = group[j], group[i]
                    group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return [(r[0], least.get(group[i]), links[i]) for i, r in enumerate(rows)]


def made_up_rows():
    """Random words; copies with some words changed, from near to far, and one large group of near copies."""
    rng = random.Random(4)
    word = lambda: "w" + str(rng.randrange(9000))
    texts = [[word() for _ in range(rng.choice([3, 5, 60, 200]))] for _ in range(60)]
    for changes in (0, 0, 1, 1, 2, 4, 8):
        for text in texts[:40]:
            copy = list(text)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    big = [word() for _ in range(150)]
    texts += [[*big[:i], word(), *big[i + 1 :]] for i in range(0, 150)] * 2 + [[*big[:i], word(), *big[i + 1 :]] for i in range(0, 150)]
    rows = [(i, rng.choice([" ", "\n"]).join(t)) for i, t in enumerate(texts)]
    return rows + [(9000, None), (9001, ""), (9002, " "), (9003, "A b"), (9004, "a  B"), (None, rows[45][1]), (5, rows[5][1])]


def test_classes_match_plain_comparison(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = near_duplicates.near_duplicates_query(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_one_of_each(spark):
    # Own columns may have the names that the operator uses itself.
    names = ["_key", "_rows", "_first", "_own", "_class", "_perhaps"]
    texts = made_up_rows()[:120] + [(5, made_up_rows()[5][1]), (500, None), (500, None)]
    rows = [(i, t, *[f"{name} {i}" for name in names]) for i, t in texts]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))
    got = near_duplicates.one_of_each(docs)
    assert got.columns == docs.columns
    want = {i for i, c, _ in expected(texts) if i == c}
    kept = [tuple(r) for r in got.collect()]
    assert sorted(r[0] for r in kept) == sorted([*want, 500])
    assert set(kept) <= set(rows)
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def test_unlike_texts_of_one_template_are_rarely_copied(spark):
    """Texts that share a third of their words with all others meet few of them, not all."""
    rng = random.Random(8)
    frame = [f"frame{i}" for i in range(60)]
    texts = [(i, " ".join(frame + [f"w{rng.randrange(10**6)}" for _ in range(90)])) for i in range(1500)]
    bands = spark.createDataFrame(texts, "_key long, text string").select("_key", near_duplicates.bands_of("text").alias("_bands"))
    sizes = [r["count"] for r in near_duplicates.hubs_of_texts(bands).groupBy("hub").count().collect()]
    copies = sum(n * -(-n // near_duplicates.PART) for n in sizes)
    assert copies < 2 * len(texts)


def test_components(spark):
    edges = [(1, 3), (2, 4), (3, 4), (9, 8), (7, 7)] + [(i, i + 1) for i in range(20, 40)]
    got = graph.components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 1 for i in (1, 2, 3, 4)} | {8: 8, 9: 8, 7: 7} | {i: 20 for i in range(20, 41)}
    assert {r.node: r.component for r in got.collect()} == want
