from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripflow.llm import hard_negatives


def expected(rows, n_positives=5, k=5):
    """Plain comparison of every anchor with all rows."""
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        whole = [math.floor(256 * x) for x in vector]
        usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items())
        near = [(i, -s) for s, i in scores if i != anchor and usable[i][0] == label][:n_positives]
        for positive, high in near:
            fitting = [(i, -s) for s, i in scores if usable[i][0] != label and 80 * high <= -100 * s <= 100 * high][:k]
            found += [(anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(fitting, 1)]
    return found


def made_up_rows(spread):
    """Vectors around a few centres; small whole numbers make many ties."""
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(1500):
        centre = rng.choice(centres)
        rows.append((i, [round(spread * (x + rng.gauss(0, 0.3))) / 256 for x in centre], rng.randrange(4)))
    copies = [(2000 + i, rows[i][1], 1) for i in range(0, 400, 3)]
    odd = [(3000, None, 1), (3100, [0.5] * 6, None), (3200, [0.1, None, 0.0], 1), (3300, [float("nan")] * 6, 1), (None, [0.5] * 6, 1)]
    odd += [(3400, [float("inf")] + [0.0] * 5, 1), (3500, [], 1), (3600, [0.5, 0.2], 2), (3700, [0.0] * 6, 3), (3800, [0.5] * 6, 8), (100, rows[100][1], 9), rows[7]]
    return rows + copies + odd


@pytest.mark.parametrize("spread", [3, 300])
def test_matches_plain_comparison(spark, tmp_path, spread):
    rows = made_up_rows(spread)
    schema = "vec_id long, embedding array<double>, label int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = hard_negatives.hard_negatives_query(spark, str(tmp_path)).collect()
    want = expected(rows)
    assert len(want) > 100
    assert sorted(map(tuple, got)) == sorted(want)


def test_reading_stops_early_where_few_rows_stand_out():
    import pyarrow as pa

    rng = np.random.default_rng(0)
    vectors = rng.integers(-5, 5, (5000, 4))
    vectors[:40] += 1000
    rows = pa.table({"id": np.arange(5000), "label": np.zeros(5000, np.int64), "vector": vectors.tolist()})
    lists = hard_negatives.SortedLists(rows, 4)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read.append(len(at))
            return np.asarray(self)[at]

    lists.vectors = lists.vectors.view(Counted)
    (best,) = lists.best(np.array([1, 2, 1, 1]), np.ones(5000, bool), [(hard_negatives.LEAST, hard_negatives.MOST)], 5)
    scores = vectors @ [1, 2, 1, 1]
    assert best[:, 0].tolist() == np.lexsort((np.arange(5000), -scores))[:5].tolist()
    assert sum(read) < 1000


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert hard_negatives.hard_negatives_query(spark, str(tmp_path)).count() == 0
