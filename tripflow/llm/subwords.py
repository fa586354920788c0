"""Byte-level BPE with a tokenizer's JSON file: merge rounds over one flat array of symbols.

Texts are split by the tokenizer's pattern, and the distinct words of many texts
lie one after another in one array of symbols, first one for each byte. Every
round merges the neighbours of lowest rank in each word, found by binary search
over the sorted keys of all pairs, until no word has a pair left. In words longer
than two tokens can reach, distant places merge in the same round, so a text
without spaces takes no more rounds than other texts.

Nulls: a NULL text encodes as an empty one, to no ids; NULL, or no ids, decode to
an empty text. Added tokens in a text, such as an end-of-text mark, get their own
id. Decoding skips ids that the vocabulary lacks and puts U+FFFD for bytes that
aren't UTF-8. Letters and digits are those of the installed ``regex`` package;
characters added to Unicode lately may be split otherwise by other programs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

TOKENIZER_FILE = "byte_bpe_50k.json"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.iinfo(np.int32).max
# Characters of text worked on at a time, and words a task remembers; a full memory is emptied.
CHARACTERS_AT_ONCE = 500_000
REMEMBERED_WORDS = 150_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class Tokenizer:
    """What a tokenizer file says, as arrays that tasks can search."""

    def __init__(self, description: str):
        file = json.loads(description)
        vocabulary = file["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in file["added_tokens"]}
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[letter] for letter in letters], np.int32)

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in file["model"]["merges"]]
        pairs = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in merges], np.int64)
        self.made = np.array([vocabulary[left + right] for left, right in merges], np.int32)
        # The last entry stands for pairs that never merge.
        self.ranks = np.append(np.argsort(pairs), NO_MERGE).astype(np.int32)
        self.pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self.longest = max(map(len, vocabulary))

        of_letter = {letter: byte for byte, letter in enumerate(letters)}
        tokens = {i: bytes(map(of_letter.__getitem__, token)) for token, i in vocabulary.items()}
        tokens |= {i: token.encode("utf-8") for token, i in self.added.items()}
        by_id = [tokens.get(i, b"") for i in range(max(tokens) + 2)]  # the last is for unknown ids
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_ends = np.cumsum([len(token) for token in by_id])

    def ranks_at(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each of the places ``at``."""
        following = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at].astype(np.int64) << 32 | symbols[following]
        found = np.searchsorted(self.pairs, wanted)
        is_pair = (self.pairs[found] == wanted) & (words[following] == words[at]) & (following > at)
        return np.where(is_pair, self.ranks[found], NO_MERGE)


def places_to_merge(ranks: np.ndarray, words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Pairs that can merge now: no pair in their block or the blocks beside it comes first.

    A short word is one block. Blocks are so long that whatever happens further
    away can't reach such a pair. In a row of equal pairs, which overlap, every
    other one merges, counted from the first.
    """
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    lowest = np.minimum.reduceat(ranks, starts)
    same_word = words[starts[1:]] == words[starts[:-1]]
    near = lowest.copy()
    near[1:] = np.minimum(near[1:], np.where(same_word, lowest[:-1], NO_MERGE))
    near[:-1] = np.minimum(near[:-1], np.where(same_word, lowest[1:], NO_MERGE))
    chosen = (ranks == np.repeat(near, np.diff(np.append(starts, len(ranks))))) & (ranks != NO_MERGE)
    place = np.arange(len(ranks))
    first = np.maximum.accumulate(np.where(np.append(False, ranks[1:] == ranks[:-1]), 0, place))
    return np.flatnonzero(chosen & chosen[first] & ((place - first) % 2 == 0))


def encode_words(raw: list[bytes], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and the number of ids of each word."""
    lengths = np.array([len(word) for word in raw])
    words = np.repeat(np.arange(len(raw)), lengths)
    place = np.arange(len(words))
    in_word = place - (np.cumsum(lengths) - lengths)[words]
    blocks = np.cumsum(in_word % (2 * tokenizer.longest) == 0)
    ids = np.full(len(words), -1, np.int32)
    owners = words
    symbols = tokenizer.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    ranks = tokenizer.ranks_at(symbols, words, place)
    while len(symbols):
        unfinished = np.zeros(len(raw), bool)
        unfinished[words[ranks != NO_MERGE]] = True
        going = unfinished[words]
        ids[place[~going]] = symbols[~going]
        symbols, words, blocks, place, ranks = (a[going] for a in (symbols, words, blocks, place, ranks))
        if not len(symbols):
            break
        merging = places_to_merge(ranks, words, blocks)
        symbols[merging] = tokenizer.made[ranks[merging]]
        left = np.ones(len(symbols), bool)
        left[merging + 1] = False
        symbols, words, blocks, place, ranks = (a[left] for a in (symbols, words, blocks, place, ranks))
        merged = merging - np.arange(len(merging))
        changed = np.concatenate([merged, merged[merged > 0] - 1])
        ranks[changed] = tokenizer.ranks_at(symbols, words, changed)
    final = ids >= 0
    return ids[final], np.bincount(owners[final], minlength=len(raw))


class KnownWords(dict):
    """Word -> its ids as packed int32."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def learn(self, words: set[str]) -> None:
        new = words - self.keys()
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = words
        for token in new & self.tokenizer.added.keys():
            self[token] = self.tokenizer.added[token].to_bytes(4, "little")
        new = list(new - self.tokenizer.added.keys())
        if new:
            ids, counts = encode_words([word.encode("utf-8") for word in new], self.tokenizer)
            packed, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self.update((word, packed[start:end]) for word, start, end in zip(new, [0, *ends], ends))


def text_groups(sizes: list[int], most: int) -> Iterator[slice]:
    """Neighbouring texts of about ``most`` characters together."""
    start = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def token_ids(text: Column, description: str) -> Column:
    """Token ids of ``text`` as an array of ints, by the tokenizer file with these contents."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(description)
        known = KnownWords(tokenizer)
        words_of = regex.compile(WORDS).findall
        # The longest of several added tokens at one place counts.
        added = sorted(tokenizer.added, key=len, reverse=True)
        at_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

        def split(text: str) -> list[str]:
            if not any(token in text for token in added):
                return words_of(text)
            parts = at_added.split(text)
            return [word for part in parts for word in ([part] if part in tokenizer.added else words_of(part))]

        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            packed, lengths = pa.BufferOutputStream(), [0]
            for group in text_groups([len(text) for text in texts], CHARACTERS_AT_ONCE):
                word_lists = [split(text) for text in texts[group]]
                known.learn(set().union(*word_lists))
                for words in word_lists:
                    ids = b"".join(map(known.__getitem__, words))
                    packed.write(ids)
                    lengths.append(len(ids) // 4)
            ends = np.cumsum(lengths)
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, packed.getvalue()])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            pa.default_memory_pool().release_unused()

    return encode(text)


def decoded_text(ids: Column, description: str) -> Column:
    """The text that an array of token ids stands for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(description)
        sizes = np.diff(tokenizer.token_ends, prepend=0)
        for batch in batches:
            texts: list[str] = []
            counts = batch.value_lengths().fill_null(0).to_pylist()
            for group in text_groups(counts, CHARACTERS_AT_ONCE // 4):
                tokens = batch[group].flatten().to_numpy(zero_copy_only=False)
                tokens = np.where((tokens < 0) | (tokens >= len(sizes)), len(sizes) - 1, tokens)
                lengths = sizes[tokens]
                ends = np.cumsum(lengths)
                # Where each byte of the text lies in the table of all tokens' bytes.
                source = np.repeat(tokenizer.token_ends[tokens] - ends, lengths) + np.arange(ends[-1] if len(ends) else 0)
                joined = tokenizer.token_bytes[source].tobytes()
                cuts = np.append(0, ends)[[0, *accumulate(counts[group])]].tolist()
                texts += [joined[start:end].decode("utf-8", "replace") for start, end in zip(cuts, cuts[1:])]
            yield pa.array(texts, pa.string())
            pa.default_memory_pool().release_unused()

    return decode(ids)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def text_round_trip_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    description = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = tables.documents(spark, tables_dir, "doc_id", "text")
    encoded = docs.select("doc_id", token_ids(F.col("text"), description).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded_text(F.col("ids"), description).cast("binary"), 256).alias("decoded_sha256"),
    )
