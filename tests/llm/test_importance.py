from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import importance

# Made-up texts: two topics, odd characters, repeats and a very frequent word.
RNG = random.Random(5)
PHYSICS = ["energy", "mass", "Light", "quantum", "the", "spin", "été"]
COOKING = ["salt", "oven", "butter", "The", "sugar", "pan-fry", "x1"]


def made_up_rows():
    rows = [(i, " ".join(RNG.choices(PHYSICS if i % 3 == 0 else COOKING, k=RNG.choice([5, 19, 20, 60, 900])))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "--- !"), (None, rows[3][1]), (None, None), (7, rows[7][1]), (403, "the " * 5000)]
    return rows


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def expected(rows, target, longest, percent):
    found = [(doc_id, *features(text, longest)) for doc_id, text in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text, longest)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    scored = []
    for doc_id, n_words, buckets in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = {id(r): i + 1 for i, r in enumerate(order[: percent * len(order) // 100])}
    return [(r[0], *r[2:], drawn.get(id(r))) for r in scored]


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 70)])
def test_weights_and_draws_match_plain_computation(spark, longest, percent):
    rows, target = made_up_rows(), [" ".join(RNG.choices(PHYSICS, k=40)) for _ in range(9)] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.ranked(importance.scored(docs, wanted, longest), percent).drop("n_words").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows, target, longest, percent), key=str)


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 70_000, (20, 1000)), rng.integers(-9000, 9000, 1000)
    assert (importance.total_gains(counts, importance.signed_planes(gains)) == counts @ gains).all()


def test_drawn_documents_keep_their_columns_and_resemble_the_target(spark):
    rows = [(i, text, f"own {i}") for i, text in made_up_rows()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    target = spark.createDataFrame([(" ".join(PHYSICS * 9),)], "text string")
    drawn = importance.resampled(docs, target).collect()
    assert drawn and set(map(tuple, drawn)) <= set(rows)
    # A third of all documents share the target's topic.
    assert sum(r.doc_id % 3 == 0 for r in drawn) > 2 / 3 * len(drawn)
    assert importance.resampled(docs.limit(0), target).count() == 0
    assert importance.resampled(docs, target.limit(0)).count() == len(drawn)
