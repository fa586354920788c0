"""Byte-level BPE: ranked merges folded over the bytes of distinct words, and decoding from a vocabulary.

Texts are split by the tokenizer's pattern. Every distinct piece of a task is
encoded once: starting from single bytes, the neighbouring pair whose joined
bytes have the lowest rank is merged until no pair has a rank. The token ids of
a text are the concatenated ids of its pieces. Decoding looks up the bytes of
every id and concatenates them.

Nulls: a NULL text encodes as an empty one, to no ids; no ids, or a NULL array,
decode to no bytes. Special-token strings are ordinary text. Ids outside the
vocabulary fail.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces a task remembers; a full memory is emptied, which costs time only.
REMEMBERED_PIECES = 150_000
# Longer pieces are merged one by one with a heap, so that they don't take quadratic time.
SHORT_PIECE = 64
# Texts whose pieces are held at a time.
TEXTS_AT_ONCE = 200
NO_RANK = np.iinfo(np.int32).max


def read_vocabulary(path: str) -> list[bytes]:
    """The bytes of every token by id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PairRanks:
    """Ranks of joined neighbours, for arrays of left and right token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        # The last entry stands for pairs without a rank.
        table = np.array(sorted(found) + [(np.iinfo(np.int64).max, NO_RANK)], np.int64)
        self.pairs, self.ranks = np.ascontiguousarray(table[:, 0]), table[:, 1].astype(np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK)


def merge_equal_lengths(ids: np.ndarray, pair_ranks: PairRanks) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merge rows of byte ids, one merge per row and round; returns (row numbers, their final ids) by length."""
    rows, done = np.arange(len(ids)), []
    ranks = pair_ranks(ids[:, :-1], ids[:, 1:])
    while ids.shape[1] > 1:
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(ids)), at]
        going = best != NO_RANK
        if not going.all():
            done.append((rows[~going], ids[~going]))
            rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
        if not len(rows):
            return done
        each, left = np.arange(len(ids)), np.ones(ids.shape, bool)
        ids[each, at] = best
        left[each, at + 1] = False
        ids = ids[left].reshape(len(ids), -1)
        left = np.ones(ranks.shape, bool)
        left[each, at] = False
        ranks = ranks[left].reshape(len(ids), -1)
        for first in (at - 1, at):
            here = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
            ranks[here, first[here]] = pair_ranks(ids[here, first[here]], ids[here, first[here] + 1])
    return [*done, (rows, ids)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece, from a heap of (rank, position) over linked parts."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < n:
            stop = ends[ends[start]]
            if (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(n):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if middle == 0 or middle >= n or ends[middle] != stop:
            continue
        ends[start], ends[middle] = stop, 0
        if stop < n:
            before[stop] = start
        offer(start)
        offer(before[start])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class PieceIds(dict):
    """Piece -> its ids as packed int32."""

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.pair_ranks = PairRanks(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't known yet, those of equal length together."""
        new = pieces - self.keys()
        if len(self) + len(new) > REMEMBERED_PIECES:
            self.clear()
            new = pieces
        by_length: dict[int, list[str]] = {}
        for piece in new:
            raw = piece.encode("utf-8")
            if (whole := self.ranks.get(raw)) is not None:
                self[piece] = whole.to_bytes(4, "little")
            elif len(raw) > SHORT_PIECE:
                self[piece] = np.array(merge_long(raw, self.ranks), "<i4").tobytes()
            else:
                by_length.setdefault(len(raw), []).append(piece)
        for length, equal in by_length.items():
            raw = np.frombuffer("".join(equal).encode("utf-8"), np.uint8).reshape(-1, length)
            for rows, ids in merge_equal_lengths(self.byte_ids[raw], self.pair_ranks):
                packed, size = ids.astype("<i4").tobytes(), 4 * ids.shape[1]
                for i, row in enumerate(rows.tolist()):
                    self[equal[row]] = packed[i * size : (i + 1) * size]


def token_ids(text: Column, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text`` as an array of ints."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = PieceIds(vocabulary)
        split = regex.compile(pattern).findall
        for texts in batches:
            packed, lengths = pa.BufferOutputStream(), [0]
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                split_texts = [split(t or "") for t in texts[start : start + TEXTS_AT_ONCE].to_pylist()]
                known.learn(set().union(*split_texts))
                for pieces in split_texts:
                    ids = b"".join(map(known.__getitem__, pieces))
                    packed.write(ids)
                    lengths.append(len(ids) // 4)
            ends = np.cumsum(lengths)
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, packed.getvalue()])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            pa.default_memory_pool().release_unused()

    return encode(text)


def joined(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    """The concatenated tokens of each list of ids."""
    pieces = tokens.take(lists.flatten())
    if not len(pieces):
        return pa.array([b""] * len(lists), pa.binary())
    # The pieces lie one after another in one buffer, so a text's bytes are a slice of it.
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1]
    ends = offsets[np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])]
    buffers = [None, pa.py_buffer(ends.tobytes()), pieces.buffers()[2]]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(pa.binary())


def decoded(ids: Column, vocabulary: list[bytes]) -> Column:
    """The bytes that an array of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary, pa.large_binary())
        for lists in batches:
            parts = [joined(tokens, lists[i : i + TEXTS_AT_ONCE]) for i in range(0, len(lists), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
            pa.default_memory_pool().release_unused()

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Add ``token_ids``."""
    return docs.withColumn("token_ids", token_ids(F.col("text"), vocabulary))


def token_round_trip_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes decoded from them."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_documents(tables.documents(spark, tables_dir, "doc_id", "text"), vocabulary).drop("text")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )
