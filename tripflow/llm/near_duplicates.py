"""Near-duplicate documents: a Jaccard join on five-word shingles with Bayesian candidate pruning.

Equal texts are folded into one first. Every text gets 100 MinHash values of
its shingles. Texts that agree in all four values of one of 25 bands may be
similar; a pair at similarity 0.8 has no such band once in half a million
times. The texts that share a band with the same hub, the least of a band's
texts, are compared with each other in bounded blocks: MinHash values are
compared 20 at a time, a pair is dropped as soon as the posterior probability
that its similarity reaches the threshold falls below TOLERANCE, and the
shingles of the remaining pairs are compared exactly. Blocks return counts and
a spanning forest of links, so a group of many near copies never becomes a
table of pairs. Only texts that share a band are shuffled; a table of bits tells
them from the others while the documents are read.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
of fewer than five words is one shingle. Texts without words, NULL included,
are like no other. Rows with NULL doc_id come last in their class. Texts are
told apart by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import graph, keysets, tables

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 25, 4
STEP = 20
TOLERANCE = 1e-6
# Most texts that are compared with each other in one piece, twice as many across two parts of a group.
PART = 256
BYTES_AT_ONCE = 100_000
LAST_ID = np.iinfo(np.int64).max
BASE = 0x9E3779B97F4A7C15
RANDOM = np.random.default_rng(7).integers(0, 2**63, BANDS * BAND_SIZE + SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in an array of bytes."""
    blank = np.concatenate([[True], WHITE[text], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    factors = np.full(len(text) + 1, BASE, np.uint64)
    factors[0] = 1
    inverse = np.full(len(text) + 1, pow(BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum((LOWER[text].astype(np.uint64) + np.uint64(1)) * np.cumprod(factors)[:-1])])
    hashes = (sums[ends] - sums[starts]) * np.cumprod(inverse)[starts]
    return starts, hashes ^ (hashes >> np.uint64(32))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, with the text each belongs to."""
    joined = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, words = word_hashes(joined)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    first = np.searchsorted(owner, np.arange(len(texts)))
    count = np.bincount(owner, minlength=len(texts))
    hashes = np.zeros(len(words), np.uint64)
    inside = np.arange(len(words))
    for i in range(SHINGLE):
        same = inside + i < (first + count)[owner]
        hashes += np.where(same, padded[i : i + len(words)] * RANDOM[-1 - i], np.uint64(0))
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)
    whole = inside + SHINGLE <= (first + count)[owner]
    kept = whole | ((count[owner] < SHINGLE) & (inside == first[owner]))
    return (hashes ^ (hashes >> np.uint64(29)))[kept], owner[kept]


def minhashes(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and a row of 32-bit MinHash values for each."""
    present, first = np.unique(owner, return_index=True)
    values = np.empty((len(present), BANDS * BAND_SIZE), np.uint32)
    if len(present):
        for i in range(BANDS * BAND_SIZE):
            values[:, i] = np.minimum.reduceat(((hashes * RANDOM[i]) >> np.uint64(32)).astype(np.uint32), first)
    return present, values


def band_hashes(values: np.ndarray) -> np.ndarray:
    bands = values.astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
    mixed = np.arange(BANDS, dtype=np.uint64) * np.uint64(BASE) + np.zeros((len(values), 1), np.uint64)
    for i in range(BAND_SIZE):
        mixed = (mixed ^ bands[:, :, i]) * np.uint64(BASE)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def text_chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8"))
        size += len(held[-1])
        if size >= BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


@F.arrow_udf(T.ArrayType(T.LongType()))
def bands_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Band hashes of every text; NULL for a text without words."""
    for batch in batches:
        found = []
        for texts in text_chunks(batch.to_pylist()):
            present, values = minhashes(*shingles(texts))
            bands = dict(zip(present.tolist(), band_hashes(values)))
            found += [bands.get(i) for i in range(len(texts))]
        yield pa.array(found, pa.list_(pa.int64()))


def least_matches(threshold: float) -> list[int]:
    """After each STEP values compared: the fewest matches that leave a pair a fair chance of reaching the threshold.

    With a uniform prior, P(similarity >= t | m of n match) is the chance that
    a binomial variable of n + 1 trials at t stays at or below m.
    """
    least = []
    for n in range(STEP, BANDS * BAND_SIZE + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def links(sets: list[np.ndarray], values: np.ndarray, first: int, others: np.ndarray, threshold: float, least: list[int]) -> np.ndarray:
    """Which of the texts ``others`` are similar to text ``first``."""
    matches = np.zeros(len(others), np.int64)
    for step, needed in enumerate(least):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (values[others, part] == values[first, part]).sum(axis=1)
        others, matches = others[matches >= needed], matches[matches >= needed]
    if not len(others):
        return others
    own, sizes = sets[first], np.array([len(sets[i]) for i in others])
    theirs = np.concatenate([sets[i] for i in others])
    found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
    shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return others[shared >= threshold * (len(own) + sizes - shared) - 1e-9]


def compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Per text: the documents similar to it, and the least text that it is connected with inside these rows.

    Only texts of the same hub are compared, and two texts that have several hubs
    in common count under the least of them.
    """
    least = least_matches(threshold)
    rows = rows.sort_by([("hub", "ascending"), ("part", "ascending"), ("key", "ascending")])
    hub, part, keys, copies = (rows.column(c).to_numpy() for c in ("hub", "part", "key", "copies"))
    hubs = [np.array(h) for h in rows.column("hubs").to_pylist()]
    sets: list[np.ndarray] = []
    values = []
    for texts in text_chunks(rows.column("text").to_pylist()):
        hashes, owner = shingles(texts)
        values.append(minhashes(hashes, owner)[1])
        sets += [np.unique(s) for s in np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts))))]
    values = np.concatenate(values)
    similar, roots = np.zeros(len(keys), np.int64), np.arange(len(keys))
    across = len(np.unique(part)) == 2  # each part is compared with itself elsewhere
    cuts = [*np.flatnonzero(np.append(True, hub[1:] != hub[:-1])).tolist(), len(keys)]
    for start, stop in zip(cuts, cuts[1:]):
        # Lesser hubs of each text: a pair that shares one of them counts there.
        lesser = [frozenset(h[h < hub[start]].tolist()) for h in hubs[start:stop]]
        for i in range(start, stop):
            others = np.arange(i + 1, stop)
            if across:
                others = others[part[others] != part[i]]
            if elsewhere := lesser[i - start]:
                others = others[[elsewhere.isdisjoint(lesser[j - start]) for j in others.tolist()]]
            found = links(sets, values, i, others, threshold, least)
            if len(found):
                similar[i] += copies[found].sum()
                similar[found] += copies[i]
                joined = np.unique(roots[np.append(found, i)])
                own = roots[start:stop]
                own[np.isin(own, joined)] = joined[0]
    return pa.table({"key": keys, "root": keys[roots], "similar": similar})


def hubs_of_texts(texts: DataFrame) -> DataFrame:
    """(_key, hubs) of every text that shares a band: the hubs under which it meets all texts that share one.

    A hub is dropped where all its texts also meet under a lesser hub, as near
    copies mostly do.
    """
    bands = texts.select("_key", F.explode("_bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("_key").alias("hub"), F.max("_key").alias("last")).where("hub < last").drop("last")
    found = bands.join(shared, "band").groupBy("_key").agg(F.collect_set("hub").alias("hubs"))
    found = tables.saved(found, "hubs")
    lesser = found.select(F.col("_key").alias("hub"), F.array_min("hubs").alias("lesser")).where("lesser < hub")
    members = found.select("_key", "hubs", F.explode("hubs").alias("hub"))
    inside = members.join(lesser, "hub").groupBy("hub").agg(F.bool_and(F.array_contains("hubs", F.col("lesser"))).alias("inside"))
    return members.join(inside.where("inside"), "hub", "left_anti").select("_key", "hub")


def similar_texts(docs: DataFrame, threshold: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Two tables by text hash ``_key``: all distinct texts, and those with similar ones.

    Texts have their least document ``_id``, its number of ``_rows`` and the
    number of ``_copies``. The others have the number of ``_similar`` documents
    with other texts and the least document ``_class`` of their class.
    """
    rows = docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"), F.xxhash64("text").alias("_key"), bands_of(F.col("text")).alias("_bands")
    ).where("_bands is not null")
    same = rows.groupBy("_key", "_id").agg(F.count(F.lit(1)).alias("_rows"), F.any_value("_bands").alias("_bands"))
    texts = same.groupBy("_key").agg(
        F.min("_id").alias("_id"), F.min_by("_rows", "_id").alias("_rows"), F.sum("_rows").alias("_copies"),
        F.any_value("_bands").alias("_bands"),
    )
    texts = tables.saved(texts, "distinct-texts")

    # The texts of a large hub are cut into parts, and every two parts meet in a lane of their own; small hubs share lanes.
    members = tables.saved(hubs_of_texts(texts), "members")
    sizes = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    lanes = max(1, members.count() // PART)
    placed = members.join(sizes, "hub").groupBy("_key").agg(F.collect_list(F.struct("hub", "parts")).alias("hubs"))
    wanted = tables.saved(placed.join(texts.select("_key", "_id", "_copies"), "_key"), "candidates")
    found = docs.select("text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"), F.xxhash64("text").alias("_key"))
    found = keysets.perhaps_among(found, wanted).join(wanted, ["_key", "_id"])
    found = found.select("_key", "_copies", "text", F.col("hubs.hub").alias("hubs"), F.inline("hubs"))
    found = found.withColumn("part", F.pmod(F.xxhash64("_key"), F.col("parts")))
    found = found.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    lane = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("hub"), F.lit(lanes)).cast("string")).otherwise(
        F.concat_ws("-", "hub", F.least("part", "other"), F.greatest("part", "other"))
    )
    found = found.select(lane.alias("lane"), "hub", "hubs", "part", F.col("_key").alias("key"), F.col("_copies").alias("copies"), "text")

    def compare_once(rows: pa.Table) -> pa.Table:
        places = np.column_stack([rows.column(c).to_numpy() for c in ("hub", "key")])
        _, first = np.unique(places, axis=0, return_index=True)  # rows may repeat
        return compare(rows.take(pa.array(first)), threshold)

    compared = tables.saved(found.groupBy("lane").applyInArrow(compare_once, "key long, root long, similar long"), "similar")
    classes = graph.components(compared.where("similar > 0").select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy(F.col("key").alias("node")).agg(F.sum("similar").alias("_similar"))
    linked = classes.join(counts, "node").withColumnRenamed("node", "_key").join(texts.select("_key", "_id"), "_key")
    firsts = linked.groupBy("component").agg(F.min("_id").alias("_class"))
    linked = linked.join(firsts, "component").select("_key", "_similar", "_class")
    return texts.drop("_bands"), tables.saved(linked, "similar-texts")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document, named by its least doc_id, and the number of documents similar to it."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    texts, linked = similar_texts(docs)
    known = texts.join(linked, "_key", "left").select(
        "_key", F.coalesce("_class", "_id").alias("_class"), (F.col("_copies") - 1 + F.coalesce("_similar", F.lit(0))).alias("_links")
    )
    found = docs.select("doc_id", F.xxhash64("text").alias("_key")).join(known, "_key", "left")
    class_id = F.coalesce("_class", "doc_id")
    return found.select(
        "doc_id", F.when(class_id != LAST_ID, class_id).alias("class_id"), F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the least doc_id of every class, with its own columns; of equal rows one stays."""
    texts, linked = similar_texts(docs)
    known = texts.join(linked, "_key", "left").where("_copies > 1 or _class is not null").select(
        "_key", (F.coalesce("_class", "_id") == F.col("_id")).alias("_stays"), F.col("_id").alias("_first"), "_rows"
    )
    known = tables.saved(known, "duplicate-texts")
    rows = docs.select(F.struct("*").alias("_own"), F.xxhash64("text").alias("_key"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"))
    alone = keysets.surely_not_among(rows, known)
    others = keysets.perhaps_among(rows, known).join(known, "_key", "left")
    others = others.where(F.col("_stays").isNull() | (F.col("_stays") & (F.col("_id") == F.col("_first"))))
    repeated = F.coalesce(F.col("_rows") > 1, F.lit(False))
    once = others.where(repeated).dropDuplicates(["_key"])
    return alone.select("_own").union(others.where(~repeated).select("_own")).union(once.select("_own")).select("_own.*")
