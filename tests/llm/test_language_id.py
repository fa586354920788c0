from __future__ import annotations

import os

import numpy as np

from tripflow.llm import language_id as lid


def test_held_out_accuracy(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    found = lid.document_language_query(spark, tables_dir)
    true = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out and lang_pred <> 'und'").join(true, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_probabilities_add_up_and_match_the_tables():
    """Texts made up for the test."""
    model = lid.KneserNey(["the cat sat on the mat", "a cat, a hat"])
    letters = np.unique(lid.characters(["the cat sat on the mat", "a cat, a hat"])[0])
    for context in ("e c", "zzz", " th"):
        runs = np.array([[*map(ord, context), int(c)] for c in letters if c], np.uint64)
        # What is left belongs to characters never seen and to the zeros that start a text.
        assert 0.85 < model.probabilities(runs).sum() < 1
    models = lid.LanguageModels.of({"a": model, "b": lid.KneserNey(["un gato y dos gatos"])})
    text = "the gatox"
    codes, _ = lid.characters([text])
    runs = np.array([codes[i - 3 : i + 1] for i in range(3, len(codes))])
    want = -np.log(model.probabilities(runs)).mean()
    assert abs(models.cross_entropies([text])[0][0, 0] - want) < 1e-4


def test_odd_rows(spark, tmp_path):
    """Texts made up for the test."""
    rows = [(i, f"the cat number {i} sat here and there", "en") for i in range(40)]
    rows += [(100 + i, f"el gato numero {i} esta aqui y alla", "es") for i in range(40)]
    rows += [(200, None, "en"), (201, "", "en"), (202, "12 !", None), (None, "the cat", None), (203, "é", None), (203, "cat " * 90000, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/a/documents.parquet")
    got = {(r.doc_id, r.lang_pred) for r in lid.document_language_query(spark, f"{tmp_path}/a").collect()}
    assert {(200, "und"), (201, "und"), (202, "und"), (None, "en"), (203, "en")} <= got and len(got) >= 85
    spark.createDataFrame(rows[80:83], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/b/documents.parquet")
    assert {r.lang_pred for r in lid.document_language_query(spark, f"{tmp_path}/b").collect()} == {"und"}
