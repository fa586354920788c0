"""Question/answer CSV lines: quote-aware field splitting and typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import INTEGER_PATTERN, java_trim
from tripflow.runtime import with_columns_once

# Stand for a comma between fields, and for a text's own mark.
MARK = "\ufdd0"
FIELD_END, OWN_MARK = MARK + "1", MARK + "0"

QA_COLUMNS = [
    ("row_id", "bigint"),
    ("question_id", "bigint"),
    ("asker_id", "bigint"),
    ("question_score", "int"),
    ("asked_at", "bigint"),
    ("tags", "string"),
    ("views", "int"),
    ("answer_count", "int"),
    ("answer_id", "bigint"),
    ("answerer_id", "bigint"),
    ("answer_score", "int"),
    ("answered_at", "bigint"),
]
OUTPUT_ORDER = [
    "row_id", "question_id", "asker_id", "question_score", "asked_at", "tags",
    "views", "answer_count", "answer_id", "answerer_id", "answer_score", "answered_at",
]


def quoted_fields(line: Column) -> Column:
    """Fields between the commas outside double quotes, which open and close from the left."""
    pieces = F.split(F.replace(line, F.lit(MARK), F.lit(OWN_MARK)), '"', -1)
    marked = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_END))).otherwise(piece))
    fields = F.split(F.array_join(marked, '"'), FIELD_END, -1)
    return F.transform(fields, lambda field: F.replace(field, F.lit(OWN_MARK), F.lit(MARK)))


def unquote(field: Column) -> Column:
    """A field wholly in double quotes loses them; a doubled quote inside stands for one."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def with_qa_parts(lines: DataFrame) -> DataFrame:
    """Add the 12 typed columns (NULL where unusable) and ``reason`` (NULL for a good record)."""
    fields = quoted_fields(F.col("line"))
    staged = with_columns_once(lines, __fields=fields)
    values = {}
    bad = []
    for i, (name, type_name) in enumerate(QA_COLUMNS):
        text = unquote(F.get(F.col("__fields"), i))
        if type_name == "string":
            values[name] = text
            continue
        trimmed = java_trim(text)
        number = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(type_name))
        values[name] = number
        bad.append((trimmed != "") & number.isNull())
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    reason = F.when(F.size("__fields") != len(QA_COLUMNS), "field_count").when(any_bad, "bad_number")
    return with_columns_once(staged, **values, reason=reason).drop("__fields")


def qa_records(lines: DataFrame) -> DataFrame:
    """Lines with exactly 12 fields whose numeric fields are empty or integers, typed."""
    parts = with_qa_parts(lines)
    return parts.where(F.col("reason").isNull()).select("line_id", "file", *OUTPUT_ORDER)


def qa_rejects(lines: DataFrame) -> DataFrame:
    parts = with_qa_parts(lines)
    return parts.where(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")
