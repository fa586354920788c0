"""Licence scan: passages compared with licence templates by the Dice coefficient of their word bigrams.

A text is cut into units at line ends and at sentence ends, and every run of
consecutive units is a passage: a sentence, a line, some paragraphs or the whole
text. Its size is its number of word pairs. A passage of a pairs can reach a
coefficient t with a template of b pairs only if t/(2-t) <= a/b <= (2-t)/t, so
the runs compared are bounded by the size of the template and not by that of
the text. A passage must also have t/(2-t) of the template's distinct pairs, so
runs are only tried in texts that have as many. The coefficient itself compares
the distinct pairs. The best passage of a template is taken first, then the best
of those that don't overlap it, and so on. Where templates of several licences
match the same passage, only the best counts: passages are the same if they share
over half of the longer one, so a notice inside a full text is still found.

Templates are collected and sent to every task; texts aren't shuffled.

Nulls: a NULL or empty text matches nothing. Equal matches of one licence
in a document are counted together; rows that repeat a doc_id are treated
as one document. A passage of one word has no bigram and matches nothing.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import tables
from tripflow.llm.licence_texts import TEMPLATES

MIN_DICE = 0.8
UNIT_ENDS = re.compile(rb"\n|(?<=[.!?])[\"')\]]*[\x20\x09-\x0D]+")
# Lower-case ASCII letters and digits stay, other ASCII characters part words; other scripts belong to words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Template(NamedTuple):
    licence: str
    pairs: frozenset
    least: int
    """Distinct pairs that a passage must share."""
    shortest: int
    longest: int


class Match(NamedTuple):
    licence: str
    dice: float
    start: int
    end: int


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def prepared(licence: str, text: str | None, min_dice: float) -> Template:
    pairs = list(pairwise(words_of((text or "").encode())))
    ratio = (2 - min_dice) / min_dice
    return Template(
        licence, frozenset(pairs), max(1, math.ceil(len(set(pairs)) / ratio - 1e-9)),
        max(1, math.ceil(len(pairs) / ratio - 1e-9)), math.floor(len(pairs) * ratio + 1e-9),
    )


def earlier_places(ids: np.ndarray) -> np.ndarray:
    """For each element the place where its value came last before, or -1."""
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    earlier = np.full(len(ids), -1)
    earlier[order[1:][same]] = order[:-1][same]
    return earlier


def best_passages(template: Template, known: np.ndarray, earlier: np.ndarray, edges: np.ndarray, min_dice: float) -> Iterator[Match]:
    """The template's best passages that don't overlap; ``known`` marks the pairs it has, ``edges`` are the units' bounds in words."""
    reach = np.concatenate([[0], np.cumsum(known)])
    stops = np.minimum(edges[:-1] + template.longest, len(known))
    hopeful = reach[stops] - reach[np.minimum(edges[:-1], len(known))] >= template.least
    found = []
    for start, stop in zip(edges[:-1][hopeful], stops[hopeful]):
        new = earlier[start:stop] < start
        distinct, shared = np.cumsum(new), np.cumsum(new & known[start:stop])
        low, high = np.searchsorted(edges, [start + template.shortest + 1, start + template.longest + 2])
        ends = edges[low:high]
        dice = 2 * shared[ends - start - 2] / (distinct[ends - start - 2] + len(template.pairs))
        good = dice >= min_dice
        found.append(np.stack([dice[good], np.full(good.sum(), start), ends[good]]))
    dice, starts, ends = np.concatenate(found, axis=1) if found else np.zeros((3, 0))
    order = np.lexsort([starts, ends - starts, -dice])
    while len(order):
        start, end = starts[order[0]], ends[order[0]]
        yield Match(template.licence, float(dice[order[0]]), int(start), int(end))
        order = order[(ends[order] <= start) | (starts[order] >= end)]


def winners(found: list[Match]) -> list[Match]:
    """Matches without a better one of another licence for the same passage."""
    if len({match.licence for match in found}) < 2:
        return found
    licences, dice, starts, ends = map(np.array, zip(*found))

    def beaten(match: Match) -> bool:
        shared = np.minimum(ends, match.end) - np.maximum(starts, match.start)
        same = 2 * shared > np.maximum(ends - starts, match.end - match.start)
        return np.any(same & (licences != match.licence) & (dice > match.dice))

    return [match for match in found if not beaten(match)]


def text_matches(text: bytes, words: list[bytes], hits: set, templates: list[Template], min_dice: float) -> list[Match]:
    """Passages of a text that match; ``hits`` are its word pairs that any template has."""
    likely = [t for t in templates if t.least <= len(hits) and len(hits & t.pairs) >= t.least]
    if not likely:
        return []
    edges = np.unique(np.cumsum([0] + [len(words_of(unit)) for unit in UNIT_ENDS.split(text)]))
    numbers: dict = {}
    ids = np.array([numbers.setdefault(pair, len(numbers)) for pair in pairwise(words)])
    earlier, found = earlier_places(ids), []
    for template in likely:
        known = np.zeros(len(numbers), bool)
        known[[numbers[pair] for pair in hits & template.pairs]] = True
        found += best_passages(template, known[ids], earlier, edges, min_dice)
    return winners(found)


def licence_matches(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """Per document and licence: the best coefficient and the number of distinct matching passages.

    ``templates`` has the columns licence and template.
    """
    known = [prepared(r.licence, r.template, min_dice) for r in templates.select("licence", "template").collect()]
    known = [t for t in known if t.pairs]
    every_pair = set().union(*[t.pairs for t in known])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, licences, dice, passages = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or b""
                words = words_of(text)
                for match in text_matches(text, words, every_pair.intersection(pairwise(words)), known, min_dice):
                    rows.append(row)
                    licences.append(match.licence)
                    dice.append(match.dice)
                    passages.append(hashlib.md5(b" ".join(words[match.start : match.end])).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(licences, pa.string()), pa.array(dice, pa.float64()),
                 pa.array(passages, pa.binary())],
                ["doc_id", "licence", "dice", "passage"],
            )

    schema = T.StructType([docs.schema["doc_id"]]).add("licence", "string").add("dice", "double").add("passage", "binary")
    found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, schema)
    return found.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.count_distinct("passage").alias("n_passages"))


def licence_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in the documents, with their best match."""
    templates = spark.createDataFrame(TEMPLATES, "licence string, template string")
    return licence_matches(tables.documents(spark, tables_dir, "doc_id", "text"), templates)
