from __future__ import annotations

import re

from tripflow.llm import quality

SPACE = " \t\n\x0b\x0c\r"


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + j for starts in seen.values() if len(starts) > 1 for i in starts for j in range(5)}
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)), len(repeated),
    )


TEXTS = [
    None, "", " \t\n", "one", "a b c d e a b c d e", "x " * 30, "a b c d e f\na b c d e f\n\n \nz", "# * $ % & | < > é ü",
    "long " + "word%d " * 3000 % tuple(range(3000)), "\x1c a b c\r\nd\re", "a a a a a a b a a a a a",
]


def test_counts_match_plain_python(spark):
    rows = [(i, t, "en", None, "mine") for i, t in enumerate(TEXTS)] + [(None, "same row", None, "s", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    measured = quality.with_measures(docs)
    for r in measured.collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected_counts(r.text), r.text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    kept = quality.reject_low_quality(docs)
    assert kept.columns == docs.columns
    assert quality.reject_low_quality(docs.limit(0)).count() == 0


def test_limits_follow_the_group(spark):
    """Texts made up for the test: one source always writes tables, the other never does."""
    prose = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    table = lambda i: " | ".join(f"w{i}x{j}" for j in range(40))
    rows = [(i, prose(i), "en", "prose") for i in range(300)] + [(1000 + i, table(i), "en", "tables") for i in range(300)]
    rows += [(5000, table(5000), "en", "prose"), (5001, table(5001), "en", "tables")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.reject_low_quality(docs).collect()}
    assert kept == {r[0] for r in rows} - {5000}
