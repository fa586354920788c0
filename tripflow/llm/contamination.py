"""Benchmark decontamination by winnowed word n-gram fingerprints.

Texts are lower-cased (A-Z) and cut into words. A benchmark window is ten
consecutive words of an item; a shorter item is one window. From the hashes of
all half-window word runs, winnowing keeps the least in each window, so two
texts that share a whole window always share a kept fingerprint. Documents are
joined with the benchmark on these few fingerprints; only the documents found
are then compared window by window, which extends each hit to every matching
word and leaves no chance matches.

Nulls: a NULL or empty text has no words and no hits. NULL item ids are left
out of the lists of items, though their windows still count as hits. Repeated
documents get equal results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.words import (
    ASCII_MARKS, covered_words, hash_each, lower_ascii, split_words, window_hashes, window_minima,
)
from tripflow.runtime import with_columns_once

WINDOW = 10


def word_hashes(df: DataFrame) -> DataFrame:
    """Add ``_hashes``: a hash for each lower-cased word of ``text``."""
    df = with_columns_once(df, _words=split_words(lower_ascii(F.col("text")), ASCII_MARKS))
    return with_columns_once(df, _hashes=hash_each(F.col("_words"))).drop("_words")


def fingerprints(df: DataFrame, spans: list[int], *keys: str) -> DataFrame:
    """Distinct fingerprints of every row, for each span: the least half-span run hash inside each run of ``span`` words."""

    def with_span(span: int) -> Column:
        run = max(1, span // 2)
        minima = F.array_distinct(window_minima(F.col(f"_runs_{span}"), span - run + 1))
        return F.transform(minima, lambda print: F.struct(F.lit(span).alias("span"), print.alias("print")))

    df = with_columns_once(df, **{f"_runs_{span}": window_hashes(F.col("_hashes"), max(1, span // 2)) for span in spans})
    return df.select(*keys, F.inline(F.concat(*map(with_span, spans))))


def windows(df: DataFrame, span: int, *keys: str) -> DataFrame:
    """Every run of ``span`` words: its start and hash."""
    each = df.where(F.size("_hashes") >= span)
    return each.select(*keys, F.lit(span).alias("span"), F.posexplode(window_hashes(F.col("_hashes"), span)).alias("start", "window"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per text that shares a window with an item: ``_text_key``, ``n_hit`` and the sorted ``items``.

    ``_text_key`` is the MD5 of the text, so equal texts are compared once.
    """
    items = word_hashes(items.select(F.col("item_id").cast("string").alias("item"), "text")).drop("text")
    items = tables.saved(items.withColumn("span", F.least(F.size("_hashes"), F.lit(window))).where("span > 0"), "items")
    # At most ``window`` different spans exist.
    spans = sorted(r.span for r in items.select("span").distinct().collect())
    if not spans:
        return docs.sparkSession.createDataFrame([], "_text_key string, n_hit bigint, items array<string>")
    texts = docs.select("text").where(F.length("text") > 0).withColumn("_text_key", F.md5("text"))
    hashed = word_hashes(texts).drop("text")
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    of = lambda span: items.where(F.col("span") == span).drop("span")

    known = union([fingerprints(of(s), [s]) for s in spans]).distinct()
    found = fingerprints(hashed, spans, "_text_key")  # all spans in one scan
    candidates = tables.saved(found.join(known, ["span", "print"], "left_semi").select("_text_key").distinct(), "candidates")

    suspects = word_hashes(texts.join(candidates, "_text_key", "left_semi").dropDuplicates(["_text_key"])).drop("text")
    benchmark_windows = union([windows(of(s), s, "item") for s in spans]).groupBy("span", "window").agg(
        F.collect_set("item").alias("items")
    )
    hits = union([windows(suspects, s, "_text_key") for s in spans]).join(benchmark_windows, ["span", "window"])
    runs = F.sort_array(F.collect_list(F.struct("start", F.col("span").alias("length"))))
    return hits.groupBy("_text_key").agg(
        covered_words(runs).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def attach_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``n_hit``, ``items`` and ``contaminated`` to rows that carry ``_text_key``."""
    found = docs.drop("n_hit", "items").join(hits, "_text_key", "left").drop("_text_key")
    return found.withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("bigint")),
        "items": F.coalesce("items", F.array().cast("array<string>")),
        "contaminated": F.col("n_hit").isNotNull(),
    })


def benchmark_contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    hits = tables.saved(benchmark_hits(docs, tables.benchmark(spark, tables_dir)), "benchmark-hits")
    n_words = F.size(split_words(F.col("text"), ASCII_MARKS)).cast("bigint")
    found = attach_hits(docs.select("doc_id", n_words.alias("n_words"), F.md5("text").alias("_text_key")), hits)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    hits = tables.saved(benchmark_hits(docs, items).select("_text_key"), "benchmark-hits")
    clean = tables.set_aside(docs, "text").withColumn("_text_key", F.md5("text")).join(hits, "_text_key", "left_anti")
    return tables.put_back(clean, docs)
