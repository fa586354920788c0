"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns documents; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import bpe, contamination, near_duplicates, quality, repeats, tables


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of passable quality for their language and source."""
    return quality.reject_low_quality(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return repeats.cut_repeats(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return contamination.drop_contaminated(docs, tables.benchmark(spark, tables_dir))


def token_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return bpe.encode_documents(docs, vocabulary).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeated-passage removal", repeated_passage_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one keeps."""
    docs = tables.documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = tables.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
