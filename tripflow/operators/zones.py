"""Zones learned from points on Earth, by k-means on the sphere."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.nearest import in_space

ROUNDS = 30
SEED = 1
# Points nearer than this to a centre, in Earth radii, count as lying on it.
SAME_PLACE = 1e-9


def on_sphere(centre) -> tuple[float, float, float]:
    length = math.hypot(*centre)
    return tuple(float(at) / length for at in centre) if length else (1.0, 0.0, 0.0)


def nearest_centre(at: Column, centres: list[tuple[float, float, float]]) -> Column:
    """(chord, zone) of the centre nearest to a place in space; straight and great-circle distances order alike.

    Of centres equally near, the first one counts.
    """

    @F.arrow_udf("chord double, zone int")
    def nearest(at: pa.Array) -> pa.Array:
        x, y, z = np.ascontiguousarray(at.flatten().to_numpy(zero_copy_only=False).reshape(-1, 3).T)
        chord, zone = np.full(len(at), np.inf), np.zeros(len(at), "int32")
        # One centre at a time, so that the distances stay in the processor's cache.
        for i, centre in enumerate(centres):
            away = np.sqrt((x - centre[0]) ** 2 + (y - centre[1]) ** 2 + (z - centre[2]) ** 2)
            np.copyto(zone, i, where=away < chord)
            np.minimum(chord, away, out=chord)
        return pa.StructArray.from_arrays([chord, zone], ["chord", "zone"])

    return nearest(at)


def zone_centres(points: DataFrame, zones: int) -> list[tuple[float, float, float]]:
    """Centres, in space, of ``zones`` zones for points with ``lat`` and ``lon``; fewer only if there are fewer places.

    Equal points are one weighted place. Every zone holds a point: a centre without any is given up, and
    the place furthest from all centres gets one instead. The driver sees one row per zone.
    """
    places = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("n"))
    places = places.select(F.array(*in_space(F.col("lat"), F.col("lon"))).alias("at"), "n").withColumn("features", array_to_vector("at")).cache()
    try:
        if places.isEmpty():
            return []
        model = KMeans(k=zones, weightCol="n", maxIter=ROUNDS, seed=SEED).fit(places) if places.limit(2).count() > 1 else None
        centres = [on_sphere(c) for c in model.clusterCenters()] if model else [tuple(places.first()["at"])]
        while True:
            found = places.select("at", nearest_centre(F.col("at"), centres).alias("near")).groupBy("near.zone").agg(
                F.max(F.struct("near.chord", "at")).alias("furthest")
            ).collect()
            centres = [centres[r.zone] for r in sorted(found, key=lambda r: r.zone)]
            furthest = max(r.furthest for r in found)
            if len(centres) >= zones or furthest.chord < SAME_PLACE:
                return centres
            centres.append(tuple(furthest["at"]))
    finally:
        places.unpersist()


def degrees(centre: tuple[float, float, float]) -> tuple[float, float]:
    """Latitude and longitude of a place in space."""
    x, y, z = centre
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
