from __future__ import annotations

import hashlib
import os

import numpy as np
import tiktoken

from tripflow.llm import bpe

TEXTS = [
    None, "", " ", "\n\n  \t x", "Hello, world's  end!", "<|endoftext|> it'll", "é日本語 текст  x", "a" * 5000,
    "=" * 700 + " " * 300, "٣٤ 12345\r\n", "🙂🙃 é", "ab" * 3000 + "the" * 999, "\x00\x85᠎ x", "a\x1cb \x1f\x1e c\u2028d\u3000 ", "½²Ⅷ x_y__z",
]


def test_ids_match_the_tokenizer_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    vocabulary = bpe.read_vocabulary(path)
    ranks = {token: i for i, token in enumerate(vocabulary)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(TEXTS)) + [(1, ""), (None, "twice"), (None, "twice")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = bpe.token_round_trip_query(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        sha = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        want.append((doc_id, len(ids), sha, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_both_merges_agree():
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    known = bpe.PieceIds(vocabulary)
    pieces = ["internationalisation", "aaaaaaaaaab", "xq", "zzzqqqjjj", "éèê日本語", "abcabcabc" * 7]
    known.learn(set(pieces))
    for piece in pieces:
        assert known[piece] == np.array(bpe.merge_long(piece.encode(), known.ranks), "<i4").tobytes()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert bpe.encode_documents(docs, [bytes([i]) for i in range(256)]).count() == 0
