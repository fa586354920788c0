from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import ngram_scores


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_matches_plain_model(spark, tmp_path):
    """Random words made up for the test."""
    rng = random.Random(2)
    text = lambda n: " ".join(f"W{int(rng.expovariate(0.2))}" + rng.choice(["", "", "É", "\x1c"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60))) for i in range(150)] + [(150, None), (151, ""), (152, " \n"), (3, "a b"), (3, "a b"), (None, "a b c")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = ngram_scores.document_likelihood_query(spark, str(tmp_path)).collect()

    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    words, pairs = Counter(), Counter()
    for i, t in rows:
        if not held(i):
            words.update(tokens(t))
            pairs.update(zip([None, *tokens(t)], tokens(t)))
    n, v = sum(words.values()), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    d = min(0.9, max(0.1, once / (once + 2 * twice)))
    want = []
    for i, t in rows:
        own = tokens(t)
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        low = lambda w: (words[w] - d if words[w] else d * v) / n
        prior = ngram_scores.PRIOR
        score = sum(math.log10((pairs[u, w] + prior * low(w)) / (words[u] + prior)) for u, w in zip([None, *own], own))
        want.append((i, held(i), len(own), sum(words[w] > 0 for w in own), n, base, score))
    key = lambda r: (str(r[0]), r[2], r[5])
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])
    assert np.isclose(sum(low(w) for w in words) + d * v / n, 1)


def test_empty_table_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    assert ngram_scores.with_scores(docs.limit(0)).count() == 0
    assert ngram_scores.with_scores(docs).first().base_score == 0
