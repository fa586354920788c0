"""Where trips concentrate: hot areas at the size that fits, significant hotspots, and days on which a cell changed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.geo import CELL_WIDTH
from tripflow.operators.aggregate import count_by, number_per_group
from tripflow.operators.breaks import best_stretches
from tripflow.operators.trips import trip_records
from tripflow.plans.trip_counts import trips_per_cell_query, trips_per_coarse_cell_query
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.runtime import written
from tripflow.sources import tables

WIDEST_AREA = 3
HOT_PERCENT = 1
FALSE_DISCOVERIES = 0.05
COARSE_CELL = r"^[0-9]{2}\.[0-9]{3},-[0-9]{2}\.[0-9]{2}$"


# --- nested areas --------------------------------------------------------------

def nested_hot_areas_query(spark: SparkSession, tables_dir: str, percent: int = HOT_PERCENT) -> DataFrame:
    """The smallest areas with one percent of all trips, not counting trips of hot areas inside them.

    Areas are named by coordinate prefixes, so each width is summed up from the
    areas of the next greater width and no area's cells are ever gathered.
    """
    counts = written(trips_per_cell_query(spark, tables_dir), "cell-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    side = lambda i: F.substring_index("cell", ",", i)
    areas = counts.select(side(1).alias("lat"), side(-1).alias("lon"), "n", F.col("n").alias("n_left"))
    found = []
    for width in range(CELL_WIDTH, WIDEST_AREA - 1, -1):
        areas = areas.groupBy(*[F.substring(c, 1, width).alias(c) for c in ("lat", "lon")]).agg(F.sum("n").alias("n"), F.sum("n_left").alias("n_rest"))
        is_hot = 100 * F.col("n_rest") >= percent * total
        hot = areas.where(is_hot & (F.col("n_rest") > 0))
        found.append(hot.select(F.concat_ws(",", "lat", "lon").alias("area"), F.lit(width).alias("width"), "n", "n_rest"))
        areas = areas.select("lat", "lon", "n", F.when(is_hot, 0).otherwise(F.col("n_rest")).alias("n_left"))
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    return every


# --- significance --------------------------------------------------------------

@F.arrow_udf(T.DoubleType())
def upper_tail(scores: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The probability that a standard normal variable is at least as great."""
    for batch in scores:
        yield pa.array([None if z is None else math.erfc(z / math.sqrt(2)) / 2 for z in batch.to_pylist()], pa.float64())


def neighbourhood_scores(areas: DataFrame) -> DataFrame:
    """Add ``z_score``, the Getis-Ord statistic of an area (x, y, n) and the areas that touch it."""
    # One row; Spark sums it up in parts.
    city = areas.agg(F.count(F.lit(1)).cast("double").alias("n_areas"), F.avg("n").alias("mean"), F.stddev_pop("n").alias("deviation"))
    around = F.array(*[F.struct((F.col("x") + a).alias("x"), (F.col("y") + b).alias("y")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    near = areas.select("n", F.inline(around)).groupBy("x", "y")
    near = near.agg(F.count(F.lit(1)).cast("double").alias("n_near"), F.sum("n").alias("trips_near"))
    of_all, of_near = F.col("n_areas"), F.col("n_near")
    divisor = F.when(of_all > 1, F.col("deviation") * F.sqrt((of_all * of_near - of_near * of_near) / (of_all - 1)))
    z_score = F.when(divisor > 0, (F.col("trips_near") - of_near * F.col("mean")) / divisor)
    return areas.join(near, ["x", "y"]).join(F.broadcast(city)).select(*areas.columns, z_score.alias("z_score"))


def with_discoveries(scored: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add ``is_hotspot``: significant by the Benjamini-Hochberg procedure over all areas with a score."""
    scored = written(scored.withColumn("p", upper_tail("z_score")), "scores")
    # Numbering takes whole numbers: equal scores may get any order, as only the last of them decides.
    tests = scored.where("p is not null").select("p", F.lit(0).alias("all"), (-F.col("z_score") * 1e9).cast("bigint").alias("by"))
    ranked = number_per_group(tests, "all", "by")
    cut = ranked.where(F.col("p") * tests.count() <= rate * F.col("position")).agg(F.max("p").alias("cut"))
    return scored.join(F.broadcast(cut)).withColumn("is_hotspot", F.coalesce(F.col("p") <= F.col("cut"), F.lit(False))).drop("p", "cut")


def hotspot_significance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas whose neighbourhood has more trips than chance explains, judged over all areas."""
    areas = trips_per_coarse_cell_query(spark, tables_dir).where(F.col("coarse_cell").rlike(COARSE_CELL))
    position: list[Column] = [F.replace(F.substring_index("coarse_cell", ",", i), F.lit(".")).cast("int") for i in (1, -1)]
    areas = written(areas.select("coarse_cell", "n", position[0].alias("x"), position[1].alias("y")), "areas")
    return with_discoveries(neighbourhood_scores(areas)).select("coarse_cell", "n", "z_score", "is_hotspot")


# --- breaks --------------------------------------------------------------------

def cell_count_breaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days over which a cell's share of all trips stayed the same."""
    lines = tables.trip_lines(spark, tables_dir, "received_at", "line")
    trips = trip_records(lines, keep=("received_at",), columns=("pickup_ts", "cell")).where("cell is not null and pickup_ts <= received_at")
    daily = written(count_by(trips.select("cell", F.to_date("pickup_ts").alias("day")), "cell", "day"), "daily-counts")
    # One row for each day on which anyone rode.
    days = daily.groupBy("day").agg(F.sum("n").alias("n")).orderBy("day").collect()
    dates, totals = [r.day for r in days], np.array([r.n for r in days], np.int64)
    number = {day: i for i, day in enumerate(dates)}

    def stretches(rows: pa.Table) -> pa.Table:
        counts = np.zeros(len(dates), np.int64)
        counts[[number[day] for day in rows.column("day").to_pylist()]] = rows.column("n").to_numpy()
        cuts = best_stretches(counts, totals)
        found = [(int(counts[a:b].sum()), int(totals[a:b].sum())) for a, b in zip(cuts, cuts[1:])]
        return pa.table({
            "cell": [rows.column("cell")[0].as_py()] * len(found),
            "first_date": pa.array([dates[a] for a in cuts[:-1]], pa.date32()),
            "last_date": pa.array([dates[b - 1] for b in cuts[1:]], pa.date32()),
            "n_trips": pa.array([s for s, _ in found], pa.int64()),
            "share": pa.array([s / e for s, e in found], pa.float64()),
        })

    return daily.groupBy("cell").applyInArrow(stretches, "cell string, first_date date, last_date date, n_trips long, share double")


# --- check SQL (DuckDB) ----------------------------------------------------

# The areas of a width are summed up from those of the next greater one, without the trips of reported areas.
_LEVEL = """
, a{w} AS (SELECT substr(lat, 1, {w}) AS lat, substr(lon, 1, {w}) AS lon, sum(n) AS n, sum(n_left) AS n_rest FROM l{up} GROUP BY 1, 2)
, l{w} AS (SELECT lat, lon, n, CASE WHEN 100 * n_rest >= (SELECT sum(n) FROM l8) THEN 0 ELSE n_rest END AS n_left FROM a{w})
"""

NESTED_HOT_AREAS_SQL = TRIP_PARTS_CTE.rstrip() + """
, l8 AS (SELECT split_part(cell, ',', 1) AS lat, split_part(cell, ',', -1) AS lon, count(*) AS n, count(*) AS n_left
  FROM records WHERE cell IS NOT NULL GROUP BY 1, 2)
""" + "".join(_LEVEL.format(w=w, up=w + 1) for w in (7, 6, 5, 4, 3)) + " UNION ALL ".join(
    f"SELECT lat || ',' || lon AS area, {w} AS width, CAST(n AS BIGINT) AS n, CAST(n_rest AS BIGINT) AS n_rest"
    f" FROM a{w} WHERE n_rest > 0 AND 100 * n_rest >= (SELECT sum(n) FROM l8)"
    for w in (7, 6, 5, 4, 3)
)
