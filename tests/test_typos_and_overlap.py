from __future__ import annotations

import datetime
import random

from tests.oracle import data_dir
from tripflow.operators.overlap import peak_overlap
from tripflow.operators.qa import qa_records
from tripflow.operators.typos import one_edit_apart
from tripflow.plans import file_join


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_pairs_match_plain_comparison(spark):
    """Short keys with many near pairs, odd characters, and very long keys."""
    rng = random.Random(9)
    keys = {"".join(rng.choices("01é🙂 \r", k=rng.randrange(5))) for _ in range(300)} | {"", "x"}
    long = "".join(rng.choices("abcdef", k=30_000))
    left = sorted(keys)[::2] + [long, long[1:]]
    right = sorted(keys)[1::2] + [long[:777] + "Z" + long[778:], long[:-2], long + "é", "x"]
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "key string")
    got = one_edit_apart(frame(left), frame(right)).collect()
    want = {(a, b) for a in left for b in right if one_edit(a, b)}
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_typing_errors_in_the_comment_dump(spark):
    tables_dir = data_dir("odd")
    keyed = file_join.keyed_lines_query(spark, tables_dir).select("side", "key").collect()
    users = {r.key for r in keyed if r.side == "left"}
    comments = [r.key for r in keyed if r.side == "right"]
    want = {(c, u, comments.count(c)) for c in set(comments) - users for u in users if one_edit(c, u)}
    got = file_join.typo_tolerant_join_query(spark, tables_dir).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_peaks_match_a_plain_count(spark):
    rng = random.Random(1)
    start = datetime.datetime(2016, 1, 1, 23, 0, 0)
    second = lambda n: start + datetime.timedelta(seconds=n)
    rows = []
    for _ in range(500):
        begin = rng.randrange(9000)
        rows.append((rng.choice("aaaab"), second(begin), second(begin + rng.choice([-5, 0, 1, 600, 8000]))))
    frame = spark.createDataFrame(rows, "cell string, start timestamp_ntz, end timestamp_ntz")
    got = {tuple(r) for r in peak_overlap(frame, "start", "end", "cell", "all").collect()}
    want = set()
    for cell in ("a", "b", "all"):
        own = [(s, e) for c, s, e in rows if cell in (c, "all") and s < e]
        counts = [(-sum(s <= at < e for s, e in own), at) for at, _ in own]
        less, at = min(counts)
        want.add((cell, -less, at))
    assert got == want


def test_a_question_may_hold_any_character(spark):
    """Made-up records whose tags hold commas, quotes and characters reserved for internal use."""
    tags = ["a,b", "\ufdd0", "\ufdd01,\ufdd00", '""x"",y']
    lines = [(i, "f", f'"{i}",2,3,4,5,"{t}",6,7,,,,') for i, t in enumerate(tags)]
    got = qa_records(spark.createDataFrame(lines, "line_id long, file string, line string")).collect()
    assert {r.line_id: r.tags for r in got} == {i: t.replace('""', '"') for i, t in enumerate(tags)}
