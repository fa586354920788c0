from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tripflow.operators.breaks import best_stretches
from tripflow.plans import hot_areas


def test_breaks_match_every_possible_division():
    rng = random.Random(3)
    for _ in range(60):
        days = rng.randrange(1, 10)
        counts = np.array([rng.choice([0, 0, 3, 40]) for _ in range(days)])
        totals = counts + np.array([rng.choice([1, 50, 60]) for _ in range(days)])

        def worth(inner):
            cuts = [0, *inner, days]
            parts = [(counts[a:b].sum(), totals[a:b].sum()) for a, b in zip(cuts, cuts[1:])]
            return sum(s * math.log(s / e) for s, e in parts if s) - 2 * math.log(days) * len(inner), -len(inner)

        best = max((worth(inner) for n in range(days) for inner in combinations(range(1, days), n)), key=lambda w: (round(w[0], 7), w[1]))
        found = best_stretches(counts, totals)
        assert found[0] == 0 and found[-1] == days
        assert abs(worth(found[1:-1])[0] - best[0]) < 1e-6 and len(found) - 2 == -best[1]


def test_planted_breaks_are_found_within_a_day():
    rng = np.random.default_rng(2)
    totals = rng.poisson(5000, 180)
    counts = rng.poisson(np.where(np.arange(180) < 70, 20, 60))
    cuts = best_stretches(counts, totals)
    assert len(cuts) == 3 and abs(cuts[1] - 70) <= 1
    assert best_stretches(rng.poisson(20, 180), totals) == [0, 180]


def test_stretches_cover_every_day(spark):
    tables_dir = data_dir("sf0.001")
    rows = hot_areas.cell_count_breaks_query(spark, tables_dir).collect()
    days = (min(r.first_date for r in rows), max(r.last_date for r in rows))
    cells = {}
    for r in rows:
        cells.setdefault(r.cell, []).append(r)
        assert 0 <= r.share <= 1
    for own in cells.values():
        own.sort(key=lambda r: r.first_date)
        assert (own[0].first_date, own[-1].last_date) == days
        assert all(a.last_date < b.first_date for a, b in zip(own, own[1:]))
    assert days[1] < datetime.date(2017, 1, 1)


def test_scores_and_discoveries_match_plain_computation(spark):
    """A grid of random counts with one busy quarter; in the odd one out all counts are equal."""
    rng = random.Random(7)
    areas = {(x, y): rng.randrange(1, 30) + 40 * (5 <= x <= 7 and 5 <= y <= 7) for x in range(20) for y in range(20) if rng.random() < 0.9}
    rows = spark.createDataFrame([(x, y, n) for (x, y), n in areas.items()], "x int, y int, n long")
    got = {(r.x, r.y): r for r in hot_areas.with_discoveries(hot_areas.neighbourhood_scores(rows)).collect()}
    N, m = len(areas), sum(areas.values()) / len(areas)
    s = math.sqrt(sum((n - m) ** 2 for n in areas.values()) / N)
    scores = {}
    for x, y in areas:
        near = [areas[x + a, y + b] for a in (-1, 0, 1) for b in (-1, 0, 1) if (x + a, y + b) in areas]
        k = len(near)
        scores[x, y] = (sum(near) - k * m) / (s * math.sqrt((N * k - k * k) / (N - 1)))
    tails = sorted(math.erfc(z / math.sqrt(2)) / 2 for z in scores.values())
    cut = max((p for i, p in enumerate(tails, 1) if p <= 0.05 * i / N), default=-1)
    assert set(got) == set(areas)
    for at, z in scores.items():
        assert abs(got[at].z_score - z) < 1e-9 and got[at].is_hotspot == (math.erfc(z / math.sqrt(2)) / 2 <= cut)
    assert got[6, 6].is_hotspot and sum(r.is_hotspot for r in got.values()) < 40
    flat = hot_areas.with_discoveries(hot_areas.neighbourhood_scores(rows.withColumn("n", F.lit(5))))
    assert {(r.z_score, r.is_hotspot) for r in flat.collect()} == {(None, False)}
    assert hot_areas.with_discoveries(hot_areas.neighbourhood_scores(rows.limit(0))).count() == 0
