"""Importance resampling: documents that look like a target collection are drawn more often.

Features of a text are runs of consecutive words, hashed into a fixed number of
buckets. The gain of a bucket tells how much more often the target uses it than
the corpus does, in thousandths of a natural logarithm. A document's weight is
its features' mean gain, rounded down. Weights are exact integers, worked out
bit by bit: a document's bucket counts become bit planes, one bit for each
bucket; so do the gains. The bits that two planes share, counted and multiplied
by the planes' powers of two, sum up to the document's total gain.

Drawing the highest scores, where a score is the weight plus Gumbel noise, equals
drawing without replacement in proportion to the exponential of the weights. The
noise depends on doc_id and seed only.

Words are runs of letters, digits and characters outside ASCII, with A-Z
lower-cased. Nulls: a NULL text has no words and weight 0; a NULL doc_id hashes
as an empty one and comes last among equal scores. Repeated rows are drawn one
by one. An empty target gives buckets that the corpus uses more a lower gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm import tables

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024
# Texts whose bit planes are held at a time, and features whose buckets a task remembers.
TEXTS_AT_ONCE = 256
REMEMBERED_FEATURES = 500_000
# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
AS_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class FeatureBuckets(dict):
    """Feature -> its bucket; a full memory is emptied."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % BUCKETS
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of a text, and the buckets of its features, repeats included."""
        words = (text or "").encode("utf-8").translate(AS_WORDS).split()
        features = list(words)
        for size in range(2, longest + 1):
            features += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN) -> DataFrame:
    """(bucket, n): features of all texts in each bucket that has any; a task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = FeatureBuckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(known.of(text, longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN) -> list[int]:
    """The gain of every bucket; the driver gets one number for each."""
    corpus = bucket_counts(docs, longest).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
    wanted = bucket_counts(target, longest).select("bucket", F.lit(0).alias("s"), F.col("n").alias("t"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t"))
    counts = every.union(corpus).union(wanted).groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    totals = counts.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = ((F.col("t") + 1).cast("double") * (F.col("all_s") + BUCKETS)) / ((F.col("s") + 1).cast("double") * (F.col("all_t") + BUCKETS))
    gains = counts.join(F.broadcast(totals)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))
    return [row.gain for row in gains.orderBy("bucket").collect()]


def bit_planes(values: np.ndarray) -> Iterator[np.ndarray]:
    """The bits of each row of numbers, lowest first, as 64-bit words; as many planes as the greatest number needs."""
    for bit in range(int(values.max(initial=0)).bit_length()):
        packed = np.packbits((values >> bit) & 1 != 0, axis=1)
        yield np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def signed_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(signed power of two, bit plane) of the gains above and below zero."""
    return [
        (sign << bit, plane[0])
        for sign in (1, -1)
        for bit, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)[None, :]))
    ]


def total_gains(counts: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Exact sum over buckets of count times gain, for each row of counts."""
    total = np.zeros(len(counts), np.int64)
    for bit, own in enumerate(bit_planes(counts)):
        for power, plane in planes:
            total += (power << bit) * np.bitwise_count(own & plane).sum(axis=1, dtype=np.int64)
    return total


def measured(text: Column, gains: list[int], longest: int = LONGEST_RUN) -> Column:
    """[number of words, number of features, weight] of a text."""

    @F.arrow_udf("array<long>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, planes = FeatureBuckets(), signed_planes(np.array(gains, np.int64))
        for batch in batches:
            found = np.zeros((len(batch), 3), np.int64)
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = found[start : start + TEXTS_AT_ONCE]
                counts = np.zeros((len(part), BUCKETS), np.int32)
                for i, text in enumerate(batch[start : start + TEXTS_AT_ONCE].to_pylist()):
                    part[i, 0], buckets = known.of(text, longest)
                    part[i, 1] = len(buckets)
                    np.add.at(counts[i], buckets, 1)
                part[:, 2] = total_gains(counts, planes) // np.maximum(part[:, 1], 1)
            yield pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, 3), pa.int32()), found.ravel())

    return measure(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from the first 32 bits of a hash of seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    gains = bucket_gains(docs, target, longest)
    found = docs.select("doc_id", measured(F.col("text"), gains, longest).alias("found"))
    found = found.select("doc_id", *[F.get("found", i).alias(name) for i, name in enumerate(("n_words", "n_features", "weight"))])
    return found.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def ranked(scores: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the drawn documents, in order of score and then doc_id; NULL for the others.

    ``scores`` should be a written table, as it is read twice. Documents are counted
    by score first, which tells how many come before each score. Then only those
    of the same score are sorted together; the noise spreads even equal texts, so
    that no drawn score has more than some ten-thousandths of all documents.
    """
    enough = F.col("n_words") >= least_words
    counts = scores.where(enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    upwards = Window.orderBy(F.desc("score"))
    above = counts.select(
        "score", (F.sum("n").over(upwards) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    # Scores are integers of some ten thousands at most, and so many rows these tables have.
    cuts = above.select("score", "before", F.expr(f"{percent} * total div 100").alias("drawn")).where("before < drawn")
    placed = scores.join(F.broadcast(cuts), "score", "left")
    may_count = enough & F.col("before").isNotNull()
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "n_features", "weight")
    rank = F.col("before") + F.row_number().over(order)
    inside = placed.where(may_count).withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    outside = placed.where(~may_count).withColumn("rank", F.lit(None).cast("bigint"))
    return inside.unionByName(outside).select(*scores.columns, "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, **options) -> DataFrame:
    """The drawn documents with their own columns; of rows that share a doc_id, all stay if one is drawn."""
    scores = tables.saved(scored(docs, target, **options), "importance")
    drawn = ranked(scores, percent).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")


def importance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to resemble the benchmark's texts."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    scores = tables.saved(scored(docs, tables.benchmark(spark, tables_dir)), "importance")
    return ranked(scores).select("doc_id", "n_features", "weight", "score", "rank")
