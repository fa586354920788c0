"""Question/answer dump jobs: typed records, rejects, and reconciling the two dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import java_trim
from tripflow.operators.qa import qa_records, qa_rejects
from tripflow.operators.ranking import ranks
from tripflow.sources import tables

DUMP_A = "qa_dump_a"
DUMP_B = "qa_dump_b"


def qa_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa_records(tables.qa_lines(spark, tables_dir))


def qa_line_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa_rejects(tables.qa_lines(spark, tables_dir))


def run_qa_line_rejects(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    qa_line_rejects_query(spark, tables_dir).write.mode("errorifexists").parquet(out_path)


def qa_join_by_question_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a dump-a and a dump-b record with the same question id."""
    records = qa_records_query(spark, tables_dir).where(F.col("question_id").isNotNull())
    left = records.where(F.col("file").startswith(DUMP_A)).select("question_id", F.col("line_id").alias("left_line_id"))
    right = records.where(F.col("file").startswith(DUMP_B)).select("question_id", F.col("line_id").alias("right_line_id"))
    return left.join(right, "question_id")


def qa_dump_diff_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of one dump whose exact text is absent from the other dump."""
    lines = tables.qa_lines(spark, tables_dir)
    a = lines.where(F.col("file").startswith(DUMP_A))
    b = lines.where(F.col("file").startswith(DUMP_B))
    only_a = a.join(b.select("line"), "line", "left_anti").select("line_id", F.lit("a").alias("side"), "line")
    only_b = b.join(a.select("line"), "line", "left_anti").select("line_id", F.lit("b").alias("side"), "line")
    return only_a.unionByName(only_b)


def tag_answer_times(records: DataFrame) -> DataFrame:
    """Per tag: questions, answered questions and the median seconds until the first answer.

    A question's rows repeat per answer and dump; its tags and time are those of its smallest line_id.
    """
    records = records.where("question_id is not null and asked_at is not null")
    first = F.min_by(F.struct("tags", "asked_at"), "line_id")
    questions = records.groupBy("question_id").agg(first.alias("q")).select("question_id", "q.*")
    answers = records.select("question_id", "answered_at").where("answered_at is not null").distinct()
    times = questions.select("question_id", "asked_at").join(answers, "question_id").where("answered_at >= asked_at")
    times = times.groupBy("question_id").agg(F.min(F.col("answered_at") - F.col("asked_at")).alias("seconds"))
    tags = F.array_distinct(F.transform(F.split("tags", ","), lambda tag: java_trim(F.lower(tag))))
    tagged = questions.join(times, "question_id", "left").select(F.explode(tags).alias("tag"), "seconds").where("tag <> ''")
    # Few distinct waiting times share many questions, so the median works on counts.
    counts = tagged.groupBy("tag", "seconds").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("tag").agg(
        F.sum("n").alias("n_questions"),
        F.coalesce(F.sum(F.when(F.col("seconds").isNotNull(), F.col("n"))), F.lit(0)).alias("n_answered"),
        F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"),
    )


def tag_answer_times_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_answer_times(qa_records_query(spark, tables_dir))


def answerer_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users ranked by whose questions they answer; every distinct answer is a vote by the asker."""
    votes = qa_records_query(spark, tables_dir).where("asker_id <> answerer_id and answer_id is not null")
    votes = votes.select(F.col("asker_id").alias("voter"), F.col("answerer_id").alias("candidate"), "answer_id").distinct()
    votes = votes.groupBy("voter", "candidate").agg(F.count(F.lit(1)).alias("n"))
    return ranks(votes).select(F.col("user").alias("user_id"), "n_votes", "rank")


QA_DUMP_DIFF_SQL = """
SELECT line_id, 'a' AS side, line FROM qa_lines WHERE starts_with(file, 'qa_dump_a')
  AND line NOT IN (SELECT line FROM qa_lines WHERE starts_with(file, 'qa_dump_b'))
UNION ALL
SELECT line_id, 'b' AS side, line FROM qa_lines WHERE starts_with(file, 'qa_dump_b')
  AND line NOT IN (SELECT line FROM qa_lines WHERE starts_with(file, 'qa_dump_a'))
"""
