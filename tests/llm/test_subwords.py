from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tripflow.llm import subwords

# Made-up texts: odd characters, marks that look like special tokens, and long runs.
TEXTS = [
    None, "", " ", "\n\n  \t x", "Hello, world's  end!", "<|endoftext|> it'll", "a  <|endoftext|>  b<|endoftext|><|endoftext|", "é日本語 текст  x",
    "a" * 5000, "=" * 701 + " " * 300, "٣٤ 12345\r\n", "🙂🙃 é", "ab" * 3000 + "the" * 999, "\x00\x85 x", "a\x1cb \x1f\x1e c d　 ", "½²Ⅷ x_y__z",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], subwords.TOKENIZER_FILE)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_texts_match_the_tokenizer_library(spark, tmp_path, path):
    library = Tokenizer.from_file(path)
    rows = list(enumerate(TEXTS)) + [(1, ""), (None, "twice"), (None, "twice")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = subwords.text_round_trip_query(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_long_words_merge_in_the_library_s_order(path):
    library = Tokenizer.from_file(path)
    tokenizer = subwords.Tokenizer(subwords.read_tokenizer(path))
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=size)) for letters in ("ab", "aaab", "etaoin", "abcdefghijklmnopqrstuvwxyz", "日本é") for size in (1, 2, 7, 300, 4000)]
    ids, counts = subwords.encode_words([w.encode() for w in words], tokenizer)
    want = [library.encode(w).ids for w in words]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_decoding_any_ids(spark, path):
    library = Tokenizer.from_file(path)
    lists = [[], None, [50256, 5, 50256], [162, 245, 98, 162], [50255, 999999, -1, 0]]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "i int, ids array<int>")
    got = rows.select("i", subwords.decoded_text(rows.ids, subwords.read_tokenizer(path)).alias("text")).collect()
    want = {i: library.decode([t for t in ids or [] if 0 <= t < 2**31], skip_special_tokens=False) for i, ids in enumerate(lists)}
    assert {r.i: r.text for r in got} == want
    assert rows.limit(0).select(subwords.token_ids(rows.ids.cast("string"), subwords.read_tokenizer(path))).count() == 0
