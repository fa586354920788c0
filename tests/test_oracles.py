"""Every plan query that has check SQL beside it must agree with DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same, data_dir

PLAN_MODULES = ["trip_counts", "places", "peak", "hotspots", "file_join", "qa", "users", "sketches", "ingest", "forecast", "fares", "concurrency", "trip_reports", "hot_areas"]


def _pairs():
    out = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"tripflow.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_query"):
                name = attr[: -len("_query")]
                sql = getattr(mod, name.upper() + "_SQL", None)
                if sql is not None:
                    out.append((mod_name, name))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,name", _pairs())
def test_matches_check_sql(spark, scale, mod_name, name):
    mod = importlib.import_module(f"tripflow.plans.{mod_name}")
    tables_dir = data_dir(scale)
    assert_same(getattr(mod, name + "_query")(spark, tables_dir), getattr(mod, name.upper() + "_SQL"), tables_dir)
