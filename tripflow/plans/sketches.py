"""Approximate and structural summaries of drop-off cells: distinct counts, heavy hitters, regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import CELL_PATTERN
from tripflow.operators.bloom import bloom_probe, build_bloom
from tripflow.operators.sketches import connected_min_labels, heavy_hitters
from tripflow.operators.trips import trip_records
from tripflow.plans.places import place_cells_query
from tripflow.plans.trip_counts import trips_per_cell_query
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.runtime import cut_lineage
from tripflow.sources import tables

# Relative standard deviation asked of HyperLogLog++ for per-date distinct cells.
DISTINCT_RSD = 0.01
# Keys tracked at once: estimates are off by less than 0.05% of all trips.
HEAVY_TRACKED = 10_000
# Keys kept when their estimate reaches this share; with the error bound above,
# every key at 1% is kept and no key below 0.9% can be.
HEAVY_KEEP_SHARE = 0.0095
BUSY_SHARE = 0.0005
PLACE_FILTER_FPP = 0.01


def approx_distinct_cells_per_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drop-off cells per pickup date (HyperLogLog++ sketches merged per date)."""
    trips = trip_records(tables.trip_lines(spark, tables_dir), columns=("pickup_ts", "cell"))
    trips = trips.where(F.col("pickup_ts").isNotNull() & F.col("cell").isNotNull())
    return trips.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.approx_count_distinct("cell", DISTINCT_RSD).alias("approx_cells")
    )


def heavy_hitter_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with at least 1% of trips, with estimated counts, from one pass over the trips."""
    trips = trip_records(tables.trip_lines(spark, tables_dir), columns=["cell"])
    return heavy_hitters(trips, "cell", HEAVY_KEEP_SHARE, HEAVY_TRACKED).withColumnRenamed("est", "est_n")


def hotspot_regions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy cells (at least 0.05% of trips) grouped into regions of grid-adjacent cells.

    At most 1/0.0005 = 2000 cells can be busy, so the neighbour join
    broadcasts the busy set; regions come from iterative label propagation.
    """
    counts = cut_lineage(trips_per_cell_query(spark, tables_dir))
    total = counts.select(F.sum("n")).scalar()
    busy = counts.where((F.col("n") >= F.lit(BUSY_SHARE) * total) & F.col("cell").rlike(CELL_PATTERN))
    busy = cut_lineage(
        busy.select(
            "cell", "n",
            F.translate(F.substring_index("cell", ",", 1), ".", "").cast("bigint").alias("lat_i"),
            F.translate(F.substring_index("cell", ",", -1), ".", "").cast("bigint").alias("lon_i"),
        )
    )
    steps = F.array(*[F.struct(F.lit(a).alias("dlat"), F.lit(b).alias("dlon")) for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    probes = busy.select(F.col("cell").alias("src"), "lat_i", "lon_i", F.explode(steps).alias("d")).select(
        "src", (F.col("lat_i") + F.col("d.dlat")).alias("lat_i"), (F.col("lon_i") + F.col("d.dlon")).alias("lon_i")
    )
    edges = probes.join(F.broadcast(busy.select(F.col("cell").alias("dst"), "lat_i", "lon_i")), ["lat_i", "lon_i"])
    labels = connected_min_labels(busy.select(F.col("cell").alias("node")), edges.select("src", "dst"), checkpoint=cut_lineage)
    tagged = busy.join(labels.withColumnRenamed("node", "cell"), "cell")
    regions = tagged.groupBy("label").agg(F.count(F.lit(1)).alias("region_cells"), F.sum("n").alias("region_trips"))
    return tagged.join(regions, "label").select("cell", F.col("label").alias("region"), "region_cells", "region_trips")


def bloom_filtered_trips_by_place_query(spark: SparkSession, tables_dir: str, fpp: float = PLACE_FILTER_FPP) -> DataFrame:
    """Trips whose cell a Bloom filter of the place cells accepts: a cheap pre-filter before exact profiles."""
    cells = place_cells_query(spark, tables_dir).select("cell").distinct()
    bloom = build_bloom(cells, ["cell"], cells.count(), fpp)
    trips = trip_records(tables.trip_lines(spark, tables_dir), columns=["cell"]).where(F.col("cell").isNotNull())
    return bloom_probe(trips, bloom, ["cell"]).select("line_id", "cell")


APPROX_DISTINCT_CELLS_PER_DAY_EXACT_SQL = TRIP_PARTS_CTE + """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(DISTINCT cell) AS cells FROM records
WHERE pickup_ts IS NOT NULL AND cell IS NOT NULL GROUP BY 1
"""
