"""Removal of passages that an earlier document already has, with a levelled index of suffixes.

A suffix is a position of a text; what is compared is its first 50 bytes, by a
64-bit hash. Suffixes that no other document can share are left out first: of
all 24-byte runs in the 50 bytes the one with the least hash is the suffix's
anchor, equal suffixes have equal anchors, and anchors that occur in one
document only need no further look. The others are sorted into a suffix array
per block of documents. Inside each range of the key space these arrays are
added to a family of levels: an array joins the smallest level, two levels of
similar size merge, so that there are only logarithmically many, and each
array is scanned against all levels for the first document with its suffixes.

Every byte covered by 50 bytes that also start in a document with a smaller
doc_id is removed. Matches don't cross documents and are judged on the input.
Whole texts that repeat are settled by their digest. NULL texts count as empty.
Rows with a NULL doc_id come last and, like rows that share a doc_id, don't
count as earlier than each other. Other columns are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import blocks, tables

MATCH = 50
ANCHOR = 24
LAST_ID = np.iinfo(np.int64).max
BYTES_AT_ONCE = 100_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class LevelledIndex:
    """Sorted suffix keys with the first document of each, in levels of geometrically growing size."""

    def __init__(self):
        self.levels: list[blocks.Keys] = []

    def add(self, keys: np.ndarray, firsts: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            other, their_firsts = self.levels.pop()
            keys, firsts = distinct_first(np.concatenate([other, keys]), np.concatenate([their_firsts, firsts]))
        self.levels.append((keys, firsts))

    def first_documents(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), LAST_ID)
        for level, firsts in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            found = np.where(level[at] == keys, np.minimum(found, firsts[at]), found)
        return found


def distinct_first(keys: np.ndarray, firsts: np.ndarray) -> blocks.Keys:
    """Distinct sorted keys with the least of their documents."""
    order = np.argsort(keys, kind="stable")
    keys, firsts = keys[order], firsts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.minimum.reduceat(firsts, starts) if len(starts) else firsts


def run_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ANCHOR bytes and of all runs of MATCH bytes, by start."""
    runs, factor, length = {1: text.astype(np.uint64) + np.uint64(1)}, FACTOR, 1
    factors = {1: FACTOR}

    def joined(left: int, right: int) -> np.ndarray:
        n = len(text) - left - right + 1
        return runs[left][:n] * factors[right] + runs[right][left : left + n]

    with np.errstate(over="ignore"):
        while length < 32:
            runs[2 * length] = joined(length, length)
            factor = factors[2 * length] = factor * factor
            length *= 2
        anchors = joined(16, 8)
        factors[18] = factors[16] * factors[2]
        runs[18] = joined(16, 2)
        matches = joined(32, 18)
        return mixed(anchors), mixed(matches)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTOR
    hashes ^= hashes >> np.uint64(29)
    return hashes


def suffixes(data: bytes):
    """Chunks of a block: first row, offsets of its texts, and anchor, hash, start and row of every suffix of MATCH bytes."""
    rows = blocks.from_ipc(data)
    texts = [t.encode("utf-8") for t in rows.column("text").to_pylist()]
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= BYTES_AT_ONCE):
            size += len(texts[stop])
            stop += 1
        offsets = np.cumsum([0, *map(len, texts[start:stop])])
        text = np.frombuffer(b"".join(texts[start:stop]), np.uint8)
        if len(text) >= MATCH:
            anchors, hashes = run_hashes(text)
            width = 1
            least = anchors
            while width < 16:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            rest = MATCH - ANCHOR + 1 - width
            least = np.minimum(least[: len(hashes)], least[rest : rest + len(hashes)])
            row = np.repeat(np.arange(stop - start), np.diff(offsets))[: len(hashes)]
            inside = np.flatnonzero(np.arange(len(hashes)) + MATCH <= offsets[row + 1])
            yield start, offsets, text, least[inside], hashes[inside], inside, row[inside]
        else:
            none = np.zeros(0, np.uint64)
            yield start, offsets, text, none, none, np.zeros(0, np.int64), np.zeros(0, np.int64)
        start = stop


def document_ids(data: bytes) -> np.ndarray:
    return blocks.from_ipc(data).column("_id").to_numpy()


def anchor_keys(data: bytes) -> blocks.Keys:
    """Distinct anchors of a block, each with 1, or 2 if two of its documents have it."""
    ids, keys, owners = document_ids(data), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, _, _, anchors, _, _, row in suffixes(data):
        new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])])) if len(row) else row
        keys.append(anchors[new])
        owners.append(ids[start + row[new]])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    found, least = distinct_first(keys, owners)
    _, most = distinct_first(keys, -owners)
    return found, 1 + (least != -most)


def shared_anchors(keys: np.ndarray, documents: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Of each packet, the anchors that two or more documents have."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    again = ordered[1:] == ordered[:-1]
    shared = documents > 1
    shared[order[1:][again]] = True
    shared[order[:-1][again]] = True
    cuts = np.cumsum(sizes)[:-1]
    return [k[s] for k, s in zip(np.split(keys, cuts), np.split(shared, cuts))]


def shared_suffixes(data: bytes, known: dict[str, list[bytes]]) -> list[tuple]:
    """The chunks of a block with only those suffixes whose anchor other documents have."""
    shared = np.append(blocks.unpack_all(known.get("anchor"), np.uint64), np.uint64(2**64 - 1))
    chunks = []
    for start, offsets, text, anchors, hashes, at, row in suffixes(data):
        # Neighbouring suffixes mostly have the same anchor, which is looked up once.
        new = np.flatnonzero(np.append([True], anchors[1:] != anchors[:-1])[: len(anchors)])
        here = np.repeat(shared[np.searchsorted(shared, anchors[new])] == anchors[new], np.diff(new, append=len(anchors)))
        chunks.append((start, offsets, text, hashes[here], at[here], row[here]))
    return chunks


def suffix_array(ids: np.ndarray, chunks: list[tuple]) -> blocks.Keys:
    """Sorted distinct suffixes of a block with the first document that has each."""
    keys = [np.zeros(0, np.uint64), *(hashes for _, _, _, hashes, _, _ in chunks)]
    owners = [np.zeros(0, np.int64), *(ids[start + row] for start, _, _, _, _, row in chunks)]
    return distinct_first(np.concatenate(keys), np.concatenate(owners))


def has_earlier(keys: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Which suffixes of each array start in a document before all documents of its own block."""
    index, cuts = LevelledIndex(), np.cumsum(sizes)[:-1]
    arrays = list(zip(np.split(keys, cuts), np.split(firsts, cuts)))
    for array in arrays:
        index.add(*array)
    return [index.first_documents(k) < f for k, f in arrays]


def whole_characters(gone: np.ndarray, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks of UTF-8 bytes, widened to all bytes of each character that has a marked one."""
    starts = (text & 0xC0) != 0x80
    starts[offsets[offsets < len(text)]] = True
    character = np.cumsum(starts) - 1
    marked = np.zeros(len(text), bool)
    marked[character[gone]] = True
    return marked[character]


def without_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """Add ``kept`` (binary, the bytes that stay), ``n_removed`` and ``n_spans``; ``characters`` are only cut as a whole."""
    added = ["kept", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    ids = F.coalesce("doc_id", F.lit(LAST_ID))
    rows = docs.withColumns({"text": F.coalesce("text", F.lit("")), "_id": ids, "_digest": F.md5(F.coalesce("text", F.lit("")))})
    firsts = rows.groupBy("_digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    rows = rows.join(tables.saved(firsts.drop("_last"), "repeated-texts"), "_digest", "left").drop("_digest")
    whole = F.coalesce(F.col("_id") > F.col("_first"), F.lit(False)) & (F.octet_length("text") >= MATCH)
    copies = rows.where(whole).select(
        *docs.columns, F.lit(b"").alias("kept"), F.octet_length("text").cast("bigint").alias("n_removed"),
        F.lit(1).cast("bigint").alias("n_spans"),
    )

    packed = blocks.in_blocks(rows.where(~whole).drop("_first"))
    anchors = blocks.answered(packed, anchor_keys, shared_anchors, "anchor")
    suffix_arrays = lambda data, known: suffix_array(document_ids(data), shared_suffixes(data, known))
    earlier = blocks.answered(packed, suffix_arrays, has_earlier, "earlier", anchors)

    def cut(block: int, data: bytes, known: dict[str, list[bytes]]) -> pa.Table:
        rows, ids = blocks.from_ipc(data), document_ids(data)
        chunks = shared_suffixes(data, known)
        keys, firsts = suffix_array(ids, chunks)
        is_earlier = blocks.unpack_all(known.get("earlier"), bool)
        kept, removed, spans = [], [], []
        for start, offsets, text, hashes, at, row in chunks:
            here = np.searchsorted(keys, hashes)
            at = at[is_earlier[here] | (firsts[here] < ids[start + row])]
            edges = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + MATCH, minlength=len(text) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            if characters:
                gone = whole_characters(gone, np.asarray(text), np.asarray(offsets))
            for a, b in zip(offsets, offsets[1:]):
                own = gone[a:b]
                kept.append(text[a:b][~own].tobytes())
                removed.append(int(own.sum()))
                spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        rows = rows.drop_columns(["_id"])
        for name, column in zip(added, (pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()))):
            rows = rows.append_column(name, column)
        return rows

    schema = T.StructType([*docs.schema.fields, *copies.schema.fields[-3:]])
    return blocks.with_answers(packed, anchors.unionByName(earlier), cut, schema).unionByName(copies)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, and ``n_chars`` to match if there is one.

    A character that is cut in two goes. Documents of which nothing but white
    space is left go too; documents that repeat nothing stay as they are.
    """
    found = without_repeats(tables.set_aside(docs, "doc_id", "text", "n_chars"), characters=True)
    found = found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    found = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return tables.put_back(found, docs)


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that earlier documents already have, and a digest of what is left."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    found = without_repeats(docs)
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
