"""Blocks of documents that look up hashed keys of all other blocks.

Some models and indexes need, for every n-gram or passage of a document, a
figure gathered from the whole corpus. One row per n-gram would shuffle many
times the size of the text. Here documents are packed into blocks of a few
million words at most. A block sends each distinct key once, as sorted arrays dealt
over buckets by the leading bits of the key; a bucket combines what all blocks
sent and answers each of them with an array. Key space, not
any document group, decides where a key goes, so frequent keys cost one entry
per block and no bucket grows hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.taskcontext import TaskContext

from tripflow.llm import tables
from tripflow.runtime import new_work_dir

# UTF-8 bytes of text after which a block is closed.
BLOCK_BYTES = 6_000_000
# Buckets for each shuffle partition, so that none is left without work when hashing deals them unevenly.
SPREAD = 2
# Spark's own limit for bucketed tables.
MOST_BUCKETS = 100_000
Keys = tuple[np.ndarray, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, the highest bytes of all elements first, which compresses well when they are equal."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T[::-1]).tobytes()


def unpack(raw: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(raw, np.uint8).reshape(size, -1)[::-1]
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def to_ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_ipc(raw: bytes) -> pa.Table:
    return pa.ipc.open_stream(raw).read_all()


def bucket_count(df: DataFrame) -> int:
    """Buckets grow with ``spark.sql.shuffle.partitions``, which is set by the size of the data."""
    return min(MOST_BUCKETS, SPREAD * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_blocks(docs: DataFrame, prepare: Callable[[pa.Table], bytes] = to_ipc, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows of ``docs``, with a text column, packed into a written table of block and data.

    ``prepare`` turns the rows of a block into its data. Blocks hold rows of one
    input partition; a longer document is a block of its own.
    """

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = count = 0

        def closed() -> pa.RecordBatch:
            data = prepare(pa.Table.from_batches(held))
            return pa.RecordBatch.from_pydict({"block": pa.array([first + count], pa.int64()), "data": pa.array([data], pa.binary())})

        for batch in batches:
            pa.default_memory_pool().release_unused()
            start = 0
            lengths = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
            while start < batch.num_rows:
                done = lengths[start - 1] if start else 0
                stop = min(batch.num_rows, int(np.searchsorted(lengths, done + block_bytes - size)) + 1)
                held.append(batch.slice(start, stop - start))
                size += int(lengths[stop - 1] - done)
                start = stop
                if size >= block_bytes:
                    yield closed()
                    held, size, count = [], 0, count + 1
        if held:
            yield closed()

    packed = docs.mapInArrow(pack_rows, "block long, data binary")
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "blocks")
    name = "blocks_" + path[-32:]
    # The table is bucketed, so that answers travel to the blocks and not blocks to the answers.
    packed.write.option("path", path).option("compression", "zstd").bucketBy(bucket_count(docs), "block").saveAsTable(name)
    blocks = spark.table(name)
    # The catalog entry has served to describe the buckets; the files stay in the shared folder.
    spark.sql(f"DROP TABLE {name}")
    return blocks


def answered(
    blocks: DataFrame,
    keys_of: Callable[..., Keys],
    combine: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]],
    kind: str,
    answers: DataFrame | None = None,
) -> DataFrame:
    """What all blocks together say about the keys of each: a written table of block, kind, bucket and answer.

    ``keys_of(data)``, or ``keys_of(data, answers)`` when earlier answers are
    given, returns distinct sorted uint64 keys and an int64 value for each.
    ``combine(keys, values, sizes)`` gets the packets of a bucket one after
    another and returns an array for each of them.
    """
    n = bucket_count(blocks)

    def packets(block: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        lows = (np.arange(1, n, dtype=object) * 2**64 // n).astype(np.uint64)
        cuts = [0, *np.searchsorted(keys, lows).tolist(), len(keys)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({
            "block": pa.array([block] * len(parts), pa.int64()),
            "bucket": pa.array([i for i, _, _ in parts], pa.int32()),
            "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
            "values": pa.array([pack(values[a:b]) for _, a, b in parts], pa.binary()),
        })

    schema = "block long, bucket int, keys binary, values binary"
    if answers is None:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                    yield from packets(block, *keys_of(data.as_py())).to_batches()

        sent = blocks.mapInArrow(send, schema)
    else:
        sent = with_answers(blocks, answers, lambda block, data, known: packets(block, *keys_of(data, known)), schema)

    def answer(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in rows.column("keys")]
        sizes = np.array([len(k) for k in keys])
        values = np.concatenate([unpack(v.as_py(), np.int64) for v in rows.column("values")])
        found = combine(np.concatenate(keys), values, sizes)
        return pa.table({
            "block": rows.column("block"), "kind": pa.array([kind] * len(found), pa.string()), "bucket": rows.column("bucket"),
            "answer": pa.array([pack(a) for a in found], pa.binary()),
        })

    out = "block long, kind string, bucket int, answer binary"
    return tables.saved(sent.groupBy("bucket").applyInArrow(answer, out), f"{kind}-answers")


def with_answers(blocks: DataFrame, answers: DataFrame, use: Callable[[int, bytes, dict[str, list[bytes]]], pa.Table], schema) -> DataFrame:
    """``use(block, data, answers by kind)`` for every block; answers come in the order of the buckets."""

    def join(block: pa.Table, found: pa.Table) -> pa.Table:
        known: dict[str, list[bytes]] = {}
        for row in sorted(found.select(["kind", "bucket", "answer"]).to_pylist(), key=lambda r: (r["kind"], r["bucket"])):
            known.setdefault(row["kind"], []).append(row["answer"])
        return use(block.column("block")[0].as_py(), block.column("data")[0].as_py(), known)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)


def unpack_all(parts: list[bytes] | None, dtype: type) -> np.ndarray:
    return np.concatenate([unpack(p, dtype) for p in parts]) if parts else np.zeros(0, dtype)
