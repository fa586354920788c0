"""Text sinks.  Like the jobs they serve, they refuse to overwrite an existing output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_joined(columns: Sequence[str | Column]) -> Column:
    """Columns as text joined by tabs; NULL becomes an empty field so every tab is kept."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws("\t", *parts)


def write_tab_lines(df: DataFrame, path: str, columns: Sequence[str | Column], order_by: Sequence[str | Column] = ()) -> None:
    """Write ``col TAB col ...`` lines with no header or quoting.

    With ``order_by`` the output is globally sorted: a range-partitioned sort on
    those columns, so part files read in name order give the rows in order.
    """
    out = df.select(*order_by, tab_joined(columns).alias("__value")) if order_by else df.select(tab_joined(columns).alias("__value"))
    if order_by:
        out = out.orderBy(*order_by)
    out.select(F.col("__value").alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column unchanged, one value per line, no header."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
