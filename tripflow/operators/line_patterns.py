"""Patterns of faulty trip lines: what sets them apart from clean lines, field by field.

The shape of a field keeps its punctuation and the length of its digit runs, and
shortens words. A shape is usual at its position when at least one clean line in a
thousand has it there. The pattern of a faulty line is its fault, its number of
fields and its unusual shapes, so lines broken in the same way share a pattern,
whatever their other values are, and a new kind of fault makes a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import is_decimal
from tripflow.operators.trips import FIELD_NAMES, trip_fields, with_trip_parts
from tripflow.runtime import with_columns_once, written

# A shape is usual when one in this many clean lines has it, which leaves at most as many usual shapes per position.
USUAL_ONE_IN = 1000


def field_shape(text: Column) -> Column:
    """Digits as ``0`` (at most six in a row), words with what joins them as ``a``, other characters once per run.

    The digits before the point of a plain number count as one, so that large and small amounts are alike.
    """
    number = F.regexp_replace(text, r"^([+-]?)[0-9]+", "$10")
    shape = F.regexp_replace(F.when(is_decimal(text), number.cast("string")).otherwise(text), "[0-9]", "0")
    shape = F.regexp_replace(shape, "0{7,}", "000000")
    shape = F.regexp_replace(shape, r"\p{L}(?:[\p{L}\p{M}\s.;:!?'_-]*[\p{L}\p{M}])?", "a")
    return F.regexp_replace(shape, r"([^0a])\1+", "$1")


def usual_shapes(clean: DataFrame) -> list[list[str]]:
    """The usual shapes of each position, from the fields of clean lines.

    Fields that differ in their digits only are counted together before their shape is worked out.
    """
    alike = F.array(*[F.translate(name, "123456789", "000000000") for name in FIELD_NAMES])
    counts = clean.select(F.posexplode(alike).alias("position", "text")).where("text is not null").groupBy("position", "text").count()
    counts = counts.groupBy("position", field_shape(F.col("text")).alias("shape")).agg(F.sum("count").alias("n"))
    # Every line has a first field, so the first position counts the lines.
    counts = written(counts, "field-shapes")
    n_lines = counts.where("position = 0").agg(F.sum("n")).first()[0] or 0
    usual = counts.where(F.col("n") * USUAL_ONE_IN >= n_lines).select("position", "shape").collect()
    return [sorted(r.shape for r in usual if r.position == i) for i in range(len(FIELD_NAMES))]


def with_line_patterns(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every faulty line with its ``reason``, ``n_fields`` and ``pattern``.

    ``pattern`` lists the unusual fields as ``f1=00/00/0000 00:00:00``; it is empty when only the values are
    wrong, such as a thirteenth month.
    """
    parts = with_trip_parts(lines, line).select(*lines.columns, "reason")
    usual = usual_shapes(trip_fields(parts.where("reason is null"), line))
    faulty = trip_fields(parts.where("reason is not null"), line)
    faulty = with_columns_once(faulty, shapes=F.array(*[field_shape(F.col(name)) for name in FIELD_NAMES]))
    unusual = [
        F.when(~F.get("shapes", F.lit(i)).isin(usual[i]), F.concat(F.lit(f"{name}="), F.get("shapes", F.lit(i))))
        for i, name in enumerate(FIELD_NAMES)
    ]
    return faulty.select(
        *lines.columns, "reason", "n_fields", F.concat_ws(", ", *unusual).alias("pattern")
    )
