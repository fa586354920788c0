from __future__ import annotations

import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tripflow.llm import licences, sharding, warc
from tripflow.llm.licence_texts import BSD_2_TEXT, BSD_3_TEXT, GPL_2_NOTICE, MIT_TEXT, TEMPLATES


def pairs(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return len(words) - 1, set(zip(words, words[1:]))


def test_licences_match_plain_comparison(spark):
    """Texts made up for the test around licence passages, some of them altered."""
    altered = MIT_TEXT.replace("merge, publish", "hide").replace("Software", "software")
    texts = [None, "", "x", altered, "foo\n" + TEMPLATES[-1][1] + "\nbar baz", "Released under the  MIT license", "a b " * 3000,
             "intro\n\n" + altered + "\n \noutro of more words", MIT_TEXT[: len(MIT_TEXT) // 2], "Licensed under CC BY 4.0!"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, altered)], "doc_id long, text string")
    templates = spark.createDataFrame(TEMPLATES, "licence string, template string")
    got = {(r.doc_id, r.licence): round(r.dice, 9) for r in licences.licence_matches(docs, templates).collect()}
    want, known = {}, [(name, *pairs(template)) for name, template in TEMPLATES]
    for i, text in enumerate(texts):
        units = re.split(r"\n|(?<=[.!?])[\"')\]]*\s+", text or "")
        runs = {" ".join(units[start:end]) for start in range(len(units)) for end in range(start + 1, len(units) + 1)}
        for passage in runs:
            n, a = pairs(passage)
            for name, m, b in known:
                if n > 0 and 2 / 3 <= n / m <= 3 / 2 and (dice := 2 * len(a & b) / (len(a) + len(b))) >= 0.8:
                    want[i, name] = max(round(dice, 9), want.get((i, name), 0))
    assert got == want and {(3, "MIT"), (7, "MIT")} <= set(got)


def test_licences_inside_longer_texts(spark):
    """Texts made up for the test: a licence of several paragraphs and a short notice, each amid other words."""
    paragraphs = MIT_TEXT.strip().replace("conditions:\n", "conditions:\n\n").replace("Software.\nTHE", "Software.\n\nTHE")
    texts = ["word " * 500 + "\n\n" + paragraphs + "\n\n" + "more " * 500, "Copyright 2020 Foo Ltd. All rights reserved.",
             "All rights reserved. " * 3 + "Some rights."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = spark.createDataFrame(TEMPLATES, "licence string, template string")
    got = {(r.doc_id, r.licence): (r.dice, r.n_passages) for r in licences.licence_matches(docs, templates).collect()}
    assert got == {(0, "MIT"): (1, 1), (1, "all-rights-reserved"): (1, 1), (2, "all-rights-reserved"): (1, 1)}


def test_best_licence_wins(spark):
    """Texts made up for the test around one licence each."""
    short = {"BSD-2-Clause": BSD_2_TEXT, "BSD-3-Clause": BSD_3_TEXT, "GPL-2.0": GPL_2_NOTICE}
    texts = [(name, f"Intro.\n\n{text}\nEnd.") for name, text in [*short.items(), *TEMPLATES]]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    templates = spark.createDataFrame(TEMPLATES, "licence string, template string")
    got = sorted((r.doc_id, r.licence, r.dice) for r in licences.licence_matches(docs, templates).collect())
    assert got == [(i, name, 1.0) for i, (name, _) in enumerate(texts)]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {n for n, t in TEMPLATES if len(t) > 5000}


def test_shards_are_even_and_keep_groups(spark, tmp_path):
    rows = [(i, f"text {i}" if i % 3 else f"same {i % 60}") for i in range(1003)] + [(None, None), (None, ""), (7, "text 7")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards_query(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    groups = {}
    for r in got:
        groups.setdefault(r.text_crc32, []).append(r.shard)
    whole = [len(set(s)) == 1 for s in groups.values() if len(s) > 1]
    assert all(whole)


def test_one_group_larger_than_a_shard(spark):
    docs = spark.range(200).withColumn("g", F.when(F.col("id") < 150, F.lit("one")))
    got = sharding.balanced_shards(docs, F.col("g"), F.col("id"), shards=4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in got) == [50] * 4
    assert sharding.balanced_shards(docs.limit(0), F.col("g"), F.col("id"), shards=4).count() == 0


def test_small_groups_stay_whole_beside_a_large_one(spark):
    """One group of a third of all rows, and groups of three for all but a tenth of the others."""
    g = F.when(F.col("id") < 2000, F.lit(-1)).when(F.col("id") < 5400, F.floor(F.col("id") / 3))
    got = sharding.balanced_shards(spark.range(6000).withColumn("g", g), F.col("g"), F.col("id")).collect()
    assert set(Counter(r.shard for r in got).values()) == {375}
    spread = {}
    for r in got:
        spread.setdefault(r.g, set()).add(r.shard)
    assert len(spread.pop(-1)) == 6 and len(spread.pop(None)) > 1
    assert {len(shards) for shards in spread.values()} == {1}


def test_each_round_leaves_fewer_links_cut(spark):
    """Most groups want the first shard, so the others move on to their next choice."""
    rows = [(g, size, [(size - 1, 0), (1, -1 - g % 3)]) for g, size in enumerate([9] * 5 + [4] * 20 + [2] * 30)]
    groups = spark.createDataFrame(rows, "_group long, _size long, _votes array<struct<members: long, shard: int>>")
    room, sizes, scattered, left = [60, 50, 40, 40], {g: size for g, size, _ in rows}, [], {g for g, _, _ in rows}
    for moved in sharding.propagated(groups, room):
        homes = {r[0]: r[1] for r in moved.collect()}
        assert set(homes) <= left and all(len(pieces) == 1 and pieces[0][0] == sizes[g] for g, pieces in homes.items())
        left -= set(homes)
        scattered.append(sum(sizes[g] for g in left))
    assert not left and sum(room) == 190 - sum(sizes.values()) and min(room) >= 0
    assert 2 <= len(scattered) <= 5 and scattered == sorted(set(scattered), reverse=True)


def test_groups_that_fit_nowhere_are_split(spark):
    docs = spark.range(40).withColumn("g", F.floor(F.col("id") / 8))
    got = sharding.balanced_shards(docs, F.col("g"), F.col("id"), shards=4).collect()
    spread = {g: len({r.shard for r in got if r.g == g}) for g in range(5)}
    assert sorted(spread.values()) == [1, 1, 1, 1, 4] and set(Counter(r.shard for r in got).values()) == {10}


def test_derived_warc_records(spark):
    """A response made up for the test."""
    page = ('<html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <p>no --><p>One <b>two</b></p>'
            '<script>var t="</p>";</script><a href="/x?a=1&amp;b=2">three</a><br>1 &lt; 2</body></html>')
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}"
    rows = [("<urn:1>", "http://a.example/", "2024-01-01T00:00:00Z", http), (None, None, None, None), ("<urn:2>", "u", "d", "no blank line")]
    got = warc.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http string")).collect()
    assert len(got) == 6
    meta, text = (next(r for r in got if r.refers_to == "<urn:1>" and r.record_type == k) for k in ("metadata", "conversion"))
    assert text.block == "One two\nthree\n1 < 2"
    assert "title: A & B\r\n" in meta.block and "outlink: /x?a=1&b=2\r\n" in meta.block and "http-status: 200\r\n" in meta.block
    head, _, rest = text.warc.partition("\r\n\r\n")
    assert "WARC-Refers-To: <urn:1>" in head and f"Content-Length: {len(text.block)}" in head and rest == text.block + "\r\n\r\n"
    assert meta.payload_digest == text.payload_digest and meta.record_id != text.record_id


def test_character_references(spark):
    """A response made up for the test."""
    page = ("<title>Caf&eacute; &#8217;&#x41;&amp;lt;</title><p>a &middot; b&#10;c &mdash; d&nbsp;e</p>"
            '<a href="/?a=1&copy=2&amp;b=&eacute;&#38;c">')
    row = ("<urn:1>", "u", "d", f"HTTP/1.1 200 OK\r\n\r\n{page}")
    got = warc.derived_records(spark.createDataFrame([row], "record_id string, target_uri string, date string, http string")).collect()
    blocks = {r.record_type: r.block for r in got}
    assert blocks["conversion"].endswith("a · b c — d e")
    assert "title: Café ’A&lt;\r\n" in blocks["metadata"] and "outlink: /?a=1&copy=2&b=é&c\r\n" in blocks["metadata"]


def test_attributes_in_every_notation(spark):
    """A response made up for the test."""
    page = ("<!DOCTYPE html><html class=x lang = 'pt-BR'><a href='/single'>1</a><A class=b HREF=/bare.html>2</A><a href = \"/spaced\">3</a>"
            "<a title='a > b' data-href=/no href=/after?a=b>4</a><a name=top>5</a><a\nhref='/line'>6</a><abbr href=/no>7</abbr><a href=/bare.html>8</a>")
    row = ("<urn:1>", "u", "d", f"HTTP/1.1 200 OK\r\n\r\n{page}")
    got = warc.derived_records(spark.createDataFrame([row], "record_id string, target_uri string, date string, http string")).collect()
    lines = next(r.block for r in got if r.record_type == "metadata").split("\r\n")
    assert "language: pt-BR" in lines
    assert [line for line in lines if line.startswith("outlink")] == [
        f"outlink: {link}" for link in ("/single", "/bare.html", "/spaced", "/after?a=b", "/line")
    ]
