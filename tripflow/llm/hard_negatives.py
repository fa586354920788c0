"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every anchor row takes the best-scoring rows of its own label as positives. For
each positive, its negatives are the best rows of other labels whose score lies
within a range below the positive's. Scores are inner products of vectors of
whole numbers, so they are exact and ties are real; ties go to the smaller id.

Rows are dealt to blocks, and every block meets the anchors in parts of bounded
size. Within a block each anchor runs Fagin's threshold algorithm: rows are read
dimension by dimension from sorted lists, from the high end where the anchor is
positive and from the low end where it is negative, and every row that turns up
is scored whole. No unread row can score more than the anchor's product with the
last values read, so reading stops when this threshold is strictly below the last
score wanted. Blocks send their few best rows of each anchor, and the best of
all blocks are kept.

Rows with a NULL id, label or vector, or with a component that is NULL or not
finite, take no part. Of rows that share an id, the least by label and vector
stays. Missing components at a vector's end count as 0. Anchors without a row of
their own label, or positives without negatives in range, give no rows. Scores
must fit into 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm import tables
from tripflow.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 5
# A negative scores between these percentages of the positive's score.
RANGE = (80, 100)
SCALE = 256
# Rows that a task holds of the table and of the anchors, and the first depth to which sorted lists are read.
BLOCK_ROWS = 400_000
ANCHOR_ROWS = 400_000
FIRST_DEPTH = 16
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) with components floor(scale * x), one row for each id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    vector = F.transform("vector", lambda x: F.floor(scale * x.cast("double")))
    least = F.min(F.struct(F.col("label"), vector.alias("vector")))
    return usable.groupBy("id").agg(least.alias("least")).select("id", "least.label", "least.vector")


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled with zeros to the greatest length."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(lengths), max(width, lengths.max(initial=0))), np.int64)
    found[np.arange(found.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


class SortedLists:
    """The rows of a block, by id, with their order in every dimension."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("id")
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        self.vectors = matrix(rows.column("vector"), width)
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (lowest, highest score): the k best ``wanted`` rows inside it.

        Returns an array of (row, score) for each window, best first.
        """
        used = np.flatnonzero(anchor)
        n, depth = len(self.ids), FIRST_DEPTH if len(used) else len(self.ids)
        # Sorted access starts at the end where the anchor's product is greatest.
        lists = [self.order[d, ::-1] if anchor[d] > 0 else self.order[d] for d in used]
        seen = np.zeros(n, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read = 0
        while True:
            depth = min(depth, n)
            found = np.zeros(n, bool)
            for one in lists:
                found[one[read:depth]] = True
            if not len(used):
                found[:] = True
            new = np.flatnonzero(found & ~seen & wanted)
            seen |= found
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ anchor)
            last = [self.vectors[one[depth - 1], d] for one, d in zip(lists, used)]
            threshold = int(np.dot(last, anchor[used]))
            results = []
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    kth = np.partition(scores[inside], -k)[-k]
                    inside = inside[scores[inside] >= kth]
                best = inside[np.lexsort((rows[inside], -scores[inside]))][:k]
                # Unread rows can't enter a window that is full of better ones, or that lies above the threshold.
                if depth < n and threshold >= (scores[best[-1]] if len(best) == k else low):
                    break
                results.append(np.column_stack([rows[best], scores[best]]))
            if len(results) == len(windows):
                return results
            read, depth = depth, 2 * depth


def in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search, schema: str) -> DataFrame:
    """``search(lists, anchors)`` for every block of rows with every part of the anchors, as arrow tables.

    Each row goes to one block and once to every part of the anchors, each anchor
    to one part and once to every block. There is one block for each core at least.
    """
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // BLOCK_ROWS))
    parts = -(-n_anchors // ANCHOR_ROWS) or 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).select("*", each(parts).alias("part"))
    # The anchors may be rows of the same table; new aliases tell the two sides apart.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    asked = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")).select("*", each(blocks).alias("block"))

    def meet(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return pa.table({name: [] for name in names}).cast(types)
        vectors = matrix(anchors.column("vector"))
        lists = SortedLists(rows, vectors.shape[1])
        vectors = np.pad(vectors, ((0, 0), (0, lists.vectors.shape[1] - vectors.shape[1])))
        found = [row for row in search(lists, vectors, anchors) if len(row[0])]
        columns = [np.concatenate(column) for column in zip(*found)] or [[] for _ in names]
        return pa.table(dict(zip(names, columns))).cast(types)

    names = [column.split()[0] for column in schema.split(", ")]
    types = pa.schema([(name, pa.int64()) for name in names])
    return dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(meet, schema)


def best_of_all(found: DataFrame, keys: list[str], k: int, other: str, score: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def positives(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, rank): the k best other rows of each anchor's label."""

    def search(lists: SortedLists, vectors: np.ndarray, anchors: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        for vector, anchor, label in zip(vectors, anchors.column("id").to_pylist(), anchors.column("label").to_pylist()):
            wanted = (lists.labels == label) & (lists.ids != anchor)
            (best,) = lists.best(vector, wanted, [(LEAST, MOST)], k)
            yield np.full(len(best), anchor), lists.ids[best[:, 0]], best[:, 1]

    found = in_blocks(rows, anchors, n_rows, n_anchors, search, "anchor_id long, positive_id long, positive_score long")
    return best_of_all(found, ["anchor_id"], k, "positive_id", "positive_score")


def hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = POSITIVES, k: int = NEGATIVES, within: tuple[int, int] = RANGE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for anchors that are some of ``rows``.

    Both tables have whole vectors (id, label, vector). They are read several
    times and should be written ones.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    near = tables.saved(positives(rows, anchors, n_rows, n_anchors, n_positives).drop("rank"), "positives")
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    low, high = within

    def search(lists: SortedLists, vectors: np.ndarray, anchors: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        every = (anchors.column(c).to_pylist() for c in ("id", "label", "positives"))
        for vector, anchor, label, near in zip(vectors, *every):
            # low * positive <= 100 * negative <= high * positive
            windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in near]
            for p, best in zip(near, lists.best(vector, lists.labels != label, windows, k)):
                same = np.ones(len(best), np.int64)
                yield anchor * same, p["positive_id"] * same, lists.ids[best[:, 0]], p["positive_score"] * same, best[:, 1]

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = in_blocks(rows, anchors.join(chosen, "id"), n_rows, n_anchors, search, schema)
    return best_of_all(found, ["anchor_id", "positive_id"], k, "negative_id", "negative_score").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negatives_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after one label in seven was moved on to stand for labelling errors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings", "vec_id", "label", "embedding")
    rows = rows.select(F.col("vec_id").alias("id"), label.cast("bigint").alias("label"), F.col("embedding").alias("vector"))
    rows = tables.saved(whole_vectors(rows), "whole-vectors")
    return hard_negatives(rows, rows.where("id % 100 = 0"))
