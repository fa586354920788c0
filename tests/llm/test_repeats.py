from __future__ import annotations

import hashlib
import random

import numpy as np

from tripflow.llm import blocks, repeats


def expected(rows):
    """Plain search for 50-byte strings of earlier documents."""
    first, out = {}, []
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for p in range(len(text) - 49):
            first[text[p : p + 50]] = min(i, first.get(text[p : p + 50], i))
    for (doc_id, _), (i, text) in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((doc_id, len(text), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest()))
    return out


def test_matches_plain_search(spark, tmp_path):
    """Random letters with shared passages of 30 to 120 characters, made up for the test."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [text(n) for n in (30, 49, 50, 51, 80, 120, 300)]
    rows = [(None, None), (1, ""), (2, None), (3, "x" * 200), (4, "x" * 60), (5, "ab" * 100), (None, shared[6]), (None, shared[6])]
    for i in range(6, 120):
        rows.append((i, text(rng.randrange(90)) + "".join(rng.choice(shared)[rng.randrange(20) :] + text(rng.randrange(30)) for _ in range(rng.randrange(4)))))
    rows += [(200, rows[50][1]), (201, rows[51][1]), (51, rows[52][1]), (51, rows[52][1])]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = repeats.repeated_passages_query(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_cuts_keep_replacement_characters(spark):
    """Texts made up for the test: the repeated bytes start and end inside characters, and a text has its own U+FFFD."""
    passage = "".join(chr(0x4E00 + i) for i in range(30))
    rows = [(1, "\u00e8" + passage + "\u00e8"), (2, "a\ufffdb \u00e9\u4dff" + passage + "\u00e9\ufffd c")]
    got = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "a\ufffdb \u00e9\u4dff\ufffd c"}


def test_levels_stay_few():
    index, rng = repeats.LevelledIndex(), np.random.default_rng(1)
    added = [np.unique(rng.integers(0, 5000, 100).astype(np.uint64)) for _ in range(40)]
    for i, keys in enumerate(added):
        index.add(keys, np.full(len(keys), i))
    assert len(index.levels) <= 7
    assert all((index.first_documents(keys) <= i).all() for i, keys in enumerate(added))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a" * 60, 7)], "doc_id long, text string, kept int")
    assert repeats.without_repeats(docs.limit(0)).count() == 0
    assert repeats.without_repeats(docs).first().kept == b"a" * 60


def test_packing_round_trip():
    values = np.array([1, 2**40, 3, 2**63], np.uint64)
    assert (blocks.unpack(blocks.pack(values), np.uint64) == values).all()
