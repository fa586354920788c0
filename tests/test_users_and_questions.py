"""Votes, tags and user profiles against brute-force Python over small, made-up records."""

from __future__ import annotations

import numpy as np
import pytest

from tripflow.operators.aggregate import number_per_group
from tripflow.operators.ranking import ranks
from tripflow.plans.qa import tag_answer_times
from tripflow.plans.users import user_posts

RECORDS = """line_id long, question_id long, asker_id long, asked_at long, tags string,
answer_id long, answerer_id long, answered_at long"""


def exact_ranks(votes: dict[tuple[int, int], int]) -> dict[int, float]:
    users = sorted({u for pair in votes for u in pair})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    steps = np.zeros((n, n))
    for (voter, candidate), count in votes.items():
        steps[at[candidate], at[voter]] += count
    cast = steps.sum(axis=0)
    steps = np.where(cast > 0, steps / np.maximum(cast, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * steps, np.full(n, 0.15 / n))
    return dict(zip(users, solved))


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_solve_the_equation(spark, seed):
    random = np.random.default_rng(seed)
    votes = {(1, 2): 3, (2, 1): 1}  # a cycle keeps scores moving longest
    for voter, candidate in random.integers(1, 40, (80, 2)).tolist():
        if voter != candidate:
            votes[voter, candidate] = votes.get((voter, candidate), 0) + 1
    rows = [(a, b, n) for (a, b), n in votes.items()]
    found = ranks(spark.createDataFrame(rows, "voter long, candidate long, n long")).collect()
    expected = exact_ranks(votes)
    assert {r.user: r.rank for r in found} == pytest.approx(expected, rel=0.01)
    assert sum(r.rank for r in found) == pytest.approx(1)
    assert {r.user: r.n_votes for r in found} == {u: sum(n for (_, c), n in votes.items() if c == u) for u in expected}


def test_no_votes_give_no_ranks(spark):
    assert ranks(spark.createDataFrame([], "voter long, candidate long, n long")).collect() == []


def test_tag_answer_times(spark):
    rows = [
        (5, 1, 9, 100, "Java, sql", 11, 8, 90),  # answered before it was asked
        (2, 1, 9, 100, "SQL,sql ,", 12, 8, 160),
        (3, 1, 9, 100, "other", 13, 8, 130),
        (4, 2, 9, 200, "sql", None, None, None),
        (6, 3, 9, 300, "sql", 14, 8, 310),
        (7, None, 9, 300, "sql", 15, 8, 310),
        (8, 4, 9, 400, None, 16, 8, 410),
        (9, 5, 9, 500, "new", None, None, None),
    ]
    found = tag_answer_times(spark.createDataFrame(rows, RECORDS))
    assert sorted(tuple(r) for r in found.collect()) == [("new", 1, 0, None), ("sql", 3, 2, 20.0)]


def test_posts_count_once(spark):
    comments = spark.createDataFrame([(" 7\t1\tx",), ("7\t1 \ty",), ("7\t2",), ("7",), ("a\t3",), ("",), (None,)], "line string")
    rows = [(1, 1, 7, 5, "", 3, 8, 6), (2, 1, 7, 5, "", 3, 8, 6), (3, 2, 7, 5, "", None, None, None)]
    found = user_posts(comments, spark.createDataFrame(rows, RECORDS))
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, "comment", 1), (7, "comment", 2), (7, "question", 1), (7, "question", 2), (8, "answer", 3),
    ]


def test_numbers_run_without_gaps_in_a_hot_group(spark):
    rows = [("hot" if i % 10 else "cold", i * i) for i in range(-500, 500) if i < 0 or i % 7]
    found = number_per_group(spark.createDataFrame(rows, "kind string, id long"), "kind", "id").collect()
    for kind in ("hot", "cold"):
        ordered = sorted((r.position, r.id) for r in found if r.kind == kind)
        assert [p for p, _ in ordered] == list(range(1, len(ordered) + 1))
        assert [i for _, i in ordered] == sorted(i for k, i in rows if k == kind)
    empty = spark.createDataFrame([], "kind string, id long")
    assert number_per_group(empty, "kind", "id").collect() == []
