"""Compare a Spark result with DuckDB check SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("trip_lines", "geocode_responses", "time_slots", "user_lines", "comment_lines", "qa_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd`` under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 4))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 4))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, dt.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    return (4, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
