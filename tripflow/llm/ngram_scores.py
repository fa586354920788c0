"""Log probabilities of texts under a smoothed bigram model, as a weighted backoff automaton.

The model is an automaton whose states are the words read last, with the end
of a text as the start state. A state has an arc for each word that followed it
in training. Other words take its failure arc, which costs the weight
PRIOR / (count + PRIOR) and leads to the state without history, where every
word has an arc and unknown words share one. Arcs of a state are smoothed with
PRIOR imaginary words drawn from the state below, so all arcs and the failure
arc of a state add up to one. One pass from left to right carries the state and
adds up the arcs' log10 weights.

The automaton of a large corpus fits no machine. Each block of documents
fetches the counts of its own arcs only, see ``blocks``, and walks over those.

Words are runs of anything but ASCII white space, with A-Z lower-cased; an end
follows the last word. NULL texts are empty, so they hold one end. Rows with a
NULL ``held_out`` aren't learned from. Repeated rows count each time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import blocks, tables

PRIOR = 1000.0
# Add-k smoothing of the plain unigram score given for comparison.
PLAIN_K = 0.1
END = b""
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def as_tokens(rows: pa.Table) -> bytes:
    """A block's rows without their texts, with the distinct words' hashes and every token's place among these."""
    words: defaultdict[bytes, int] = defaultdict()
    words.default_factory = words.__len__
    words[END]
    tokens, lengths = [], []
    for text in rows.column("text").to_pylist():
        own = (text or "").encode("utf-8").lower().split()
        own.append(END)
        tokens.append(np.fromiter(map(words.__getitem__, own), np.int32, len(own)))
        lengths.append(len(own))
    # Frequent words get small numbers, which compress well.
    tokens = np.concatenate(tokens)
    order = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    hashes = pd.util.hash_array(np.array(list(words), object), categorize=False)[order]
    rest = rows.drop_columns(["text"]).append_column("_length", pa.array(lengths, pa.int64()))
    parts = [blocks.to_ipc(rest), blocks.pack(place[tokens]), blocks.pack(hashes)]
    return blocks.to_ipc(pa.table({"part": pa.array(parts, pa.binary())}))


class Block:
    """Tokens of a block with the arcs that they take: word hashes are even keys, hashes of word pairs odd ones."""

    def __init__(self, data: bytes):
        rest, tokens, hashes = blocks.from_ipc(data).column("part").to_pylist()
        self.rows = blocks.from_ipc(rest)
        self.lengths = self.rows.column("_length").to_numpy()
        self.tokens, hashes = blocks.unpack(tokens, np.int32), blocks.unpack(hashes, np.uint64)
        # The word before a text's first is the end of the text before, which is the start state.
        end = self.tokens[-1]
        self.states = np.concatenate([[end], self.tokens[:-1]])
        pairs, self.pair_of = np.unique(self.states.astype(np.int64) << 32 | self.tokens, return_inverse=True)
        self.words = hashes & ~np.uint64(1)
        with np.errstate(over="ignore"):
            mixed = (hashes[pairs >> 32] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31)) ^ hashes[pairs & 0xFFFFFFFF]) * np.uint64(0x94D049BB133111EB)
        self.pairs = (mixed ^ (mixed >> np.uint64(29))) | np.uint64(1)
        self.keys, self.place = np.unique(np.concatenate([self.words, self.pairs]), return_inverse=True)

    def counts(self) -> blocks.Keys:
        """All keys of the block with their counts in its training texts."""
        learned = np.repeat(~self.rows.column("held_out").fill_null(True).to_numpy(zero_copy_only=False), self.lengths)
        own = np.concatenate([
            np.bincount(self.tokens[learned], minlength=len(self.words)), np.bincount(self.pair_of[learned], minlength=len(self.pairs))
        ])
        return self.keys, np.bincount(self.place, own, len(self.keys)).astype(np.int64)


def totals(keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Each packet's totals over all packets, after four figures on the distinct words of the bucket.

    These are the training tokens, the known words, and the words seen once and
    twice; they stand in the first packet only.
    """
    distinct, inverse = np.unique(keys, return_inverse=True)
    found = np.bincount(inverse, counts).astype(np.int64)
    words = found[(distinct & np.uint64(1)) == 0]
    figures = np.array([words.sum(), (words > 0).sum(), (words == 1).sum(), (words == 2).sum()])
    each = np.split(found[inverse], np.cumsum(sizes)[:-1])
    return [np.concatenate([figures if i == 0 else 0 * figures, counts]) for i, counts in enumerate(each)]


def corpus_figures(answers: DataFrame) -> np.ndarray:
    """The sums of the four figures over all buckets; one small row per bucket packet is read, none collected."""

    def add(batches):
        total = np.zeros(4, np.int64)
        for batch in batches:
            for answer in batch.column("answer"):
                total += blocks.unpack(answer.as_py(), np.int64)[:4]
        yield pa.RecordBatch.from_pydict({f"f{i}": pa.array([int(n)], pa.int64()) for i, n in enumerate(total)})

    sums = answers.select("answer").mapInArrow(add, "f0 long, f1 long, f2 long, f3 long")
    return np.array([n or 0 for n in sums.agg(*[F.sum(f"f{i}") for i in range(4)]).first()])


def with_scores(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Replace ``text`` by the scores of a model learned from the rows that aren't ``held_out``."""
    scores = T.StructType.fromDDL(SCORES)
    kept = docs.drop("text", *scores.names)
    docs = tables.set_aside(docs.drop(*scores.names), "doc_id", "text", "held_out")
    packed = blocks.in_blocks(docs, as_tokens)
    answers = blocks.answered(packed, lambda data: Block(data).counts(), totals, "counts")
    n_tokens, n_words, once, twice = (int(n) for n in corpus_figures(answers))
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))

    def walk(block: int, data: bytes, known: dict[str, list[bytes]]) -> pa.Table:
        own = Block(data)
        counts = np.concatenate([blocks.unpack(part, np.int64)[4:] for part in known["counts"]])[own.place]
        words, pairs = counts[: len(own.words)], counts[len(own.words) :]
        plain = np.log10((words + PLAIN_K) / (n_tokens + PLAIN_K * (n_words + 1)))
        if n_tokens:
            chance = np.where(words > 0, words - discount, discount * n_words) / n_tokens
        else:
            chance = np.ones(len(words))
        arcs = (pairs[own.pair_of] + prior * chance[own.tokens]) / (words[own.states] + prior)
        starts = np.cumsum(own.lengths) - own.lengths
        per_text = lambda values: np.add.reduceat(values, starts)
        columns = [
            own.lengths, per_text((words > 0)[own.tokens].astype(np.int64)), np.full(len(starts), n_tokens),
            per_text(plain[own.tokens]), per_text(np.log10(arcs)),
        ]
        rows = own.rows.drop_columns(["_length"])
        for name, values in zip(scores.names, columns):
            rows = rows.append_column(name, pa.array(values))
        return rows

    schema = T.StructType([*docs.drop("text").schema.fields, *scores.fields])
    found = blocks.with_answers(packed, answers, walk, schema)
    return found.toDF(*kept.columns, *scores.names)


def document_likelihood_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of every document; one in ten, by a checksum of its id, is held out from learning."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    return with_scores(docs.withColumn("held_out", held_out))
