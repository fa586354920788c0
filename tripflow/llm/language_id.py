"""Language identification with interpolated Kneser-Ney character models.

One model of four-character runs is fitted for each language, on at most
``SAMPLE_PER_LANGUAGE`` different labelled texts. The models of all languages share
sorted hash arrays: for every run seen in any language, a row holds its log
probability in each of them, and for every context the log weight of falling
back to shorter runs. A text goes to the language with the lowest cross-entropy
per character. Documents that the sample keeps aside calibrate two things: how
sharply cross-entropy differences turn into a score between 0 and 1, and the
cross-entropy above which a text is too unlike its language to be accepted.

Only letters count; everything else is one space. NULL texts and texts without
letters, or any text when nothing is labelled, are ``und`` with score 0. Rows
with a NULL language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import tables

ORDER = 4
SAMPLE_PER_LANGUAGE = 300
# One sampled document in so many calibrates instead of teaching.
CALIBRATE_EVERY = 5
# Slack, in nats per character, between the most surprising calibration text and rejection.
REJECTION_MARGIN = 0.5
SHARPNESS = (1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0)
CHARACTERS_AT_ONCE = 200_000
# Odd 64-bit factors whose multiples, added up, hash a run of characters.
MULTIPLIERS = np.random.default_rng(1).integers(0, 2**63, ORDER, np.uint64) * np.uint64(2) + np.uint64(1)
RESULT = "struct<lang:string,score:double,cross_entropy:double,accepted:boolean>"


@cache
def is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and single spaces of all texts, each after ORDER - 1 zeros, and the text each belongs to."""
    start = "\0" * (ORDER - 1)
    padded = [start + " " + text.lower().replace("\0", " ") + " " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in padded])
    codes = np.where(is_letter()[codes] | (codes == 0), codes, 32)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    return codes[kept].astype(np.uint64), owner[kept]


def run_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """A hash of every run of ``order`` characters, by start."""
    n = max(0, len(codes) - order + 1)
    return sum((codes[i : i + n] * MULTIPLIERS[i] for i in range(order)), np.zeros(n, np.uint64))


def rows_hash(rows: np.ndarray) -> np.ndarray:
    """The same hash of runs given as rows of characters."""
    return sum((column * factor for column, factor in zip(rows.T, MULTIPLIERS)), np.zeros(len(rows), np.uint64))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted keys, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """The model of one language: discounted counts of runs and totals of their contexts, as sorted hash arrays."""

    def __init__(self, texts: list[str]):
        codes, _ = characters(texts)
        self.alphabet = len(np.unique(codes)) + 1
        starts = np.arange(len(codes) - ORDER + 1)
        starts = starts[codes[starts + ORDER - 1] != 0]
        self.levels, self.runs = {}, {}
        for order in range(ORDER, 0, -1):
            hashes = run_hashes(codes, order)
            keys, first, counts = np.unique(hashes[starts], return_index=True, return_counts=True)
            starts = starts[first]
            contexts = run_hashes(codes, order - 1)[starts]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = np.clip(once / max(1, once + 2 * twice), 0.1, 0.9)
            above, inverse = np.unique(contexts, return_inverse=True)
            totals = np.bincount(inverse, counts)
            weights = discount * np.bincount(inverse) / totals
            self.levels[order] = keys, (counts - discount) / totals[inverse], above, weights
            self.runs[order] = codes[starts[:, None] + np.arange(order)]
            starts = starts + 1  # distinct longer runs are what the next level counts

    def probabilities(self, runs: np.ndarray) -> np.ndarray:
        """P(last character | those before) of runs, given as rows of characters."""
        p = np.full(len(runs), 1 / self.alphabet)
        for order in range(1, runs.shape[1] + 1):
            tail = runs[:, runs.shape[1] - order :]
            p = self.fallback(tail[:, :-1], order) * p
            at, known = find(self.levels[order][0], rows_hash(tail))
            p[known] += self.levels[order][1][at[known]]
        return p

    def fallback(self, contexts: np.ndarray, order: int) -> np.ndarray:
        at, known = find(self.levels[order][2], rows_hash(contexts))
        return np.where(known, self.levels[order][3][at], 1.0)


@dataclass
class LanguageModels:
    """All languages side by side: per order, sorted run hashes with rows of log probabilities and fallback weights."""

    languages: list[str]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unknown: np.ndarray
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    @classmethod
    def of(cls, models: dict[str, KneserNey]) -> LanguageModels:
        runs, contexts = {}, {}
        for order in range(ORDER, 0, -1):
            seen = np.unique(np.concatenate([m.runs[order] for m in models.values()]), axis=0)
            for table, rows, value in (
                (runs, seen, lambda m, rows: m.probabilities(rows)),
                (contexts, np.unique(seen[:, :-1], axis=0), lambda m, rows, order=order: m.fallback(rows, order)),
            ):
                hashes = rows_hash(rows)
                by_hash = np.argsort(hashes)
                values = np.stack([np.log(value(m, rows)) for m in models.values()], axis=1)
                table[order] = hashes[by_hash], values[by_hash].astype(np.float32)
        return cls(list(models), runs, contexts, -np.log([m.alphabet for m in models.values()]))

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of every text in every language, and which texts have a letter."""
        codes, owner = characters(texts)
        ends = np.flatnonzero(codes != 0)
        at, known = find(self.runs[ORDER][0], run_hashes(codes, ORDER)[ends - ORDER + 1])
        scores = self.runs[ORDER][1][at]
        left = np.flatnonzero(~known)
        scores[left] = 0
        # The few runs unknown to all languages fall back to shorter ones.
        for order in range(ORDER, 0, -1):
            runs = codes[ends[left][:, None] + np.arange(1 - order, 1)]
            if order < ORDER:
                at, known = find(self.runs[order][0], rows_hash(runs))
                scores[left[known]] += self.runs[order][1][at[known]]
                left, runs = left[~known], runs[~known]
            at, known = find(self.contexts[order][0], rows_hash(runs[:, :-1]))
            scores[left[known]] += self.contexts[order][1][at[known]]
        scores[left] += self.unknown
        owner = owner[ends]
        firsts = np.searchsorted(owner, np.arange(len(texts)))
        sums = np.add.reduceat(scores, firsts, axis=0, dtype=np.float64)
        lengths = np.bincount(owner, minlength=len(texts))
        letters = np.bincount(owner, codes[ends] != 32, minlength=len(texts)) > 0
        return -sums / lengths[:, None], letters

    def calibrate(self, texts: list[str], labels: list[str]) -> None:
        entropies, _ = self.cross_entropies(texts)
        own = np.array([self.languages.index(label) for label in labels])
        true = entropies[np.arange(len(texts)), own]
        self.limits = np.array([
            (true[own == i].max() if (own == i).any() else np.inf) + REJECTION_MARGIN for i in range(len(self.languages))
        ])
        fit = lambda s: np.log(posteriors(entropies, s)[np.arange(len(texts)), own] + 1e-9).sum()
        self.sharpness = max(SHARPNESS, key=fit)


def posteriors(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


def fit_models(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels | None:
    """Models from rows with text and lang; None if there are none. The sample is all that reaches the driver."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", F.xxhash64("text").alias("hash"))
    # About twice the texts needed have a hash below their language's limit, so the sort sees few rows at any scale.
    share = F.least(F.lit(1.0), 2.0 * per_language / F.greatest(F.approx_count_distinct("hash"), F.lit(1)))
    limits = rows.groupBy("lang").agg(share.alias("share"))
    near = rows.join(F.broadcast(limits), "lang").where(F.pmod("hash", F.lit(1_000_003)) < F.col("share") * 1_000_003)
    distinct = near.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    ranked = distinct.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    sample = ranked.where(F.col("rank") <= per_language).drop("hash").toPandas().sort_values(["lang", "rank"])
    if sample.empty:
        return None
    aside = sample["rank"] % CALIBRATE_EVERY == 0
    models = LanguageModels.of({lang: KneserNey(list(texts)) for lang, texts in sample[~aside].groupby("lang")["text"]})
    check = sample[aside] if aside.any() else sample
    models.calibrate(list(check["text"]), list(check["lang"]))
    return models


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of CHARACTERS_AT_ONCE characters together; one longer text is a chunk of its own."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHARACTERS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def predicted(text: Column, models: LanguageModels | None) -> Column:
    """The language, score, cross-entropy and acceptance of ``text``."""
    if models is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"),
                        F.lit(False).alias("accepted"))

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*models.languages, "und"], object)
        for batch in batches:
            best, score, entropy = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0)]
            for texts in chunks([t or "" for t in batch.to_pylist()]):
                entropies, letters = models.cross_entropies(texts)
                best.append(np.where(letters, entropies.argmin(axis=1), -1))
                score.append(np.where(letters, posteriors(entropies, models.sharpness).max(axis=1), 0.0))
                entropy.append(entropies.min(axis=1))
            best, score, entropy = map(np.concatenate, (best, score, entropy))
            accepted = (best >= 0) & (entropy <= models.limits[best])
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score), pa.array(entropy, mask=best < 0), pa.array(accepted)],
                ["lang", "score", "cross_entropy", "accepted"],
            )

    return predict(text)


def document_language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; one document in five, by a checksum of its id, is held out from learning."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    )
    models = fit_models(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predicted(F.col("text"), models).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.cross_entropy").alias("cross_entropy"), F.col("found.accepted").alias("accepted"),
    )
