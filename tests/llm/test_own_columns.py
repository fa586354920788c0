"""Stages that filter or trim documents give back every own column with its values, whatever its name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripflow.llm import contamination, ngram_scores, quality, repeats

NAMES = [
    "kept", "n_words", "_words", "_hashes", "_lang", "base_failed", "n_removed", "n_spans", "_id", "_digest", "_first", "_last",
    "_text_key", "n_hit", "items", "_length",
]
TEXT = "a plain sentence of some ten different words that tells number {} apart from others"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXT.format(i * "x"), "en", "web", *[f"{name} {i}" for name in NAMES]) for i in range(5)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", *[f"{n} string" for n in ("text", "lang", "source", *NAMES)]]))


def own_values(df, names=NAMES):
    return {r.doc_id: tuple(r[n] for n in names) for r in df.collect()}


@pytest.mark.parametrize("stage", [
    quality.reject_low_quality,
    repeats.cut_repeats,
    lambda docs: contamination.drop_contaminated(docs, docs.select(F.lit("i").alias("item_id"), F.lit("other words").alias("text")).limit(1)),
])
def test_filters_keep_all_columns(docs, stage):
    found = stage(docs)
    assert found.columns == docs.columns
    assert own_values(found) == own_values(docs)


def test_scores_keep_all_columns(docs):
    found = ngram_scores.with_scores(docs.withColumn("held_out", F.lit(False)))
    assert own_values(found) == own_values(docs)
