"""Place jobs: grid cells of geocoded places and trip profiles in those cells.

Places are a dimension table.  After a size check they are broadcast, so the
trip side is filtered and tagged with its place inside the scan stage and only
the matching trips reach the (partially aggregated) count shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import is_decimal, java_trim
from tripflow.operators.aggregate import count_by
from tripflow.operators.nearest import with_nearest
from tripflow.operators.places import geocode_rejects, normalize_place, place_cells, replies_in_force, with_reply_in_force
from tripflow.operators.trips import DROPOFF_LAT_AT, DROPOFF_LON_AT, TIME_COLUMNS, trip_records
from tripflow.plans.trip_sql import TRIP_PARTS_CTE
from tripflow.sources import tables
from tripflow.sources.sinks import write_tab_lines


def place_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One grid cell per named place, from its latest usable geocoding reply."""
    return place_cells(tables.geocode_responses(spark, tables_dir))


def geocode_reply_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that yield no place cell, with the first reason."""
    return geocode_rejects(tables.geocode_responses(spark, tables_dir))


def run_geocode_reply_rejects(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    geocode_reply_rejects_query(spark, tables_dir).write.mode("errorifexists").parquet(out_path)


def place_trips(spark: SparkSession, tables_dir: str, places: DataFrame | None = None) -> DataFrame:
    """Trip records with a pickup time whose cell is some place's cell, tagged with the place."""
    places = place_cells_query(spark, tables_dir) if places is None else places
    trips = trip_records(tables.trip_lines(spark, tables_dir), columns=(*TIME_COLUMNS, "cell")).where(
        F.col("pickup_ts").isNotNull() & F.col("cell").isNotNull()
    )
    return trips.join(places.select("place", "cell"), "cell")


def place_hourly_profile_query(spark: SparkSession, tables_dir: str, clock: int = 12) -> DataFrame:
    """Trips per (place, hour) in each place's cell; ``clock`` 12 folds 13-23 h onto 1-11."""
    hour = "hour12" if clock == 12 else "hour24"
    return count_by(place_trips(spark, tables_dir).select("place", F.col(hour).alias("hour")), "place", "hour")


def place_hourly_profile_24h_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_hourly_profile_query(spark, tables_dir, clock=24)


def place_weekday_hour_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = place_trips(spark, tables_dir).select("place", "dow", F.col("hour24").alias("hour"))
    return count_by(trips, "place", "dow", "hour")


def run_place_hourly_profile(spark: SparkSession, tables_dir: str, out_path: str, clock: int = 12) -> None:
    """Write ``hour TAB n`` lines, one folder per place (``place=<name>``), hour ascending."""
    profile = place_hourly_profile_query(spark, tables_dir, clock)
    lines = profile.select("place", "hour", F.concat_ws("\t", F.col("hour").cast("string"), F.col("n").cast("string")).alias("value"))
    (
        lines.repartition("place").sortWithinPartitions("place", "hour")
        .select("place", "value").write.mode("errorifexists").partitionBy("place").text(out_path)
    )


def place_cell_trip_lines_query(spark: SparkSession, tables_dir: str, place: str = "central plaza") -> DataFrame:
    """Raw trip lines whose drop-off cell is the cell of one named place, whatever their pickup time."""
    target = place_cells_query(spark, tables_dir).where(F.col("place") == normalize_place(F.lit(place)))
    lines = tables.trip_lines(spark, tables_dir, "line_id", "line")
    trips = trip_records(lines, keep=("line_id", "line"), columns=("pickup_ts", "cell")).where(F.col("cell").isNotNull())
    joined = trips.join(target.select("cell"), "cell")
    return joined.select("line_id", "pickup_ts", "line")


def trip_nearest_place_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoded place nearest to each trip's drop-off point, and its distance."""
    lat, lon = f"f{DROPOFF_LAT_AT}", f"f{DROPOFF_LON_AT}"
    trips = trip_records(tables.trip_lines(spark, tables_dir), keep=("line_id", lat, lon), columns=("cell",))

    def number(text: Column) -> Column:
        return F.when(is_decimal(text), text.try_cast("double"))

    points = trips.where("cell is not null").select(
        "line_id", number(java_trim(lat)).alias("lat"), number(java_trim(lon)).alias("lon")
    )
    places = place_cells_query(spark, tables_dir).select("place", number(F.col("lat")).alias("lat"), number(F.col("lon")).alias("lon"))
    return with_nearest(points, places).select("line_id", "place", "distance_m")


def trip_place_as_of_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips to the cell that a place had at pickup, by the geocoding reply in force at that time."""
    trips = trip_records(tables.trip_lines(spark, tables_dir), columns=("pickup_ts", "cell"))
    trips = trips.where("pickup_ts is not null and cell is not null")
    replies = replies_in_force(tables.geocode_responses(spark, tables_dir))
    return with_reply_in_force(trips, replies, "pickup_ts").select("line_id", "place", "response_id")


# --- check SQL (DuckDB) ----------------------------------------------------

PLACE_CELLS_CTES = r"""
r AS (
  SELECT response_id, fetched_at, body,
    lower(regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS place_key,
    json_valid(body) AS ok
  FROM geocode_responses
), j AS (
  SELECT *,
    CASE WHEN ok THEN json_extract(body, '$.results[0].geometry.location.lat') END AS jlat,
    CASE WHEN ok THEN json_extract(body, '$.results[0].geometry.location.lng') END AS jlon,
    CASE WHEN ok AND json_type(json_extract(body, '$.results')) = 'ARRAY'
         THEN json_array_length(json_extract(body, '$.results')) ELSE 0 END AS n_results
  FROM r
), t AS (
  SELECT *,
    CASE WHEN json_type(jlat) = 'VARCHAR' THEN json_extract_string(jlat, '$')
         WHEN json_type(jlat) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(jlat AS VARCHAR) END AS lat,
    CASE WHEN json_type(jlon) = 'VARCHAR' THEN json_extract_string(jlon, '$')
         WHEN json_type(jlon) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(jlon AS VARCHAR) END AS lon
  FROM j
), usable AS (
  SELECT * FROM t WHERE place_key <> '' AND ok AND n_results > 0
    AND regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), latest AS (
  SELECT place_key AS place, arg_max(response_id, (fetched_at, response_id)) AS response_id,
    arg_max(lat, (fetched_at, response_id)) AS lat, arg_max(lon, (fetched_at, response_id)) AS lon
  FROM usable GROUP BY place_key
), places AS (
  SELECT place, response_id, lat, lon,
    rpad(CASE WHEN strpos(lat, '.') = 0 THEN lat || '.' ELSE lat END, 7, '0') || ',' ||
    rpad(CASE WHEN strpos(lon, '.') = 0 THEN lon || '.' ELSE lon END, 7, '0') AS cell
  FROM latest
)
"""

PLACE_CELLS_SQL = "WITH " + PLACE_CELLS_CTES + "SELECT * FROM places"

GEOCODE_REPLY_REJECTS_SQL = r"""
WITH r AS (
  SELECT response_id, place, body,
    lower(regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS place_key,
    json_valid(body) AS ok
  FROM geocode_responses
), j AS (
  SELECT *,
    CASE WHEN ok THEN json_extract(body, '$.results[0].geometry.location.lat') END AS jlat,
    CASE WHEN ok THEN json_extract(body, '$.results[0].geometry.location.lng') END AS jlon,
    CASE WHEN ok AND json_type(json_extract(body, '$.results')) = 'ARRAY'
         THEN json_array_length(json_extract(body, '$.results')) ELSE 0 END AS n_results
  FROM r
), t AS (
  SELECT *,
    CASE WHEN json_type(jlat) = 'VARCHAR' THEN json_extract_string(jlat, '$')
         WHEN json_type(jlat) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(jlat AS VARCHAR) END AS lat,
    CASE WHEN json_type(jlon) = 'VARCHAR' THEN json_extract_string(jlon, '$')
         WHEN json_type(jlon) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(jlon AS VARCHAR) END AS lon
  FROM j
)
SELECT response_id, place,
  CASE WHEN place_key = '' THEN 'empty_place'
       WHEN NOT ok THEN 'not_json'
       WHEN n_results = 0 THEN 'no_results'
       WHEN NOT coalesce(regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
         THEN 'no_location' END AS reason
FROM t WHERE reason IS NOT NULL
"""

_PLACE_TRIPS = TRIP_PARTS_CTE.rstrip() + ",\n" + PLACE_CELLS_CTES

PLACE_HOURLY_PROFILE_SQL = _PLACE_TRIPS + """
SELECT p.place, r.hour12 AS hour, count(*) AS n FROM records r JOIN places p ON r.cell = p.cell
WHERE r.pickup_ts IS NOT NULL GROUP BY 1, 2
"""

PLACE_HOURLY_PROFILE_24H_SQL = _PLACE_TRIPS + """
SELECT p.place, r.hour24 AS hour, count(*) AS n FROM records r JOIN places p ON r.cell = p.cell
WHERE r.pickup_ts IS NOT NULL GROUP BY 1, 2
"""

PLACE_WEEKDAY_HOUR_PROFILE_SQL = _PLACE_TRIPS + """
SELECT p.place, r.dow, r.hour24 AS hour, count(*) AS n FROM records r JOIN places p ON r.cell = p.cell
WHERE r.pickup_ts IS NOT NULL GROUP BY 1, 2, 3
"""

PLACE_CELL_TRIP_LINES_SQL = _PLACE_TRIPS + """
SELECT r.line_id, r.pickup_ts, r.line FROM records r JOIN places p ON r.cell = p.cell
WHERE p.place = 'central plaza'
"""

TRIP_NEAREST_PLACE_SQL = TRIP_PARTS_CTE.rstrip() + ",\n" + PLACE_CELLS_CTES + r"""
, points AS (
  SELECT line_id, radians(TRY_CAST(lat_t AS DOUBLE)) AS lat, radians(TRY_CAST(lon_t AS DOUBLE)) AS lon FROM typed
  WHERE n_fields >= 6 AND coalesce(t4 <> 'trip_distance', true) AND cell IS NOT NULL
    AND TRY_CAST(lat_t AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(lon_t AS DOUBLE) BETWEEN -180 AND 180
), sites AS (
  SELECT place, radians(TRY_CAST(lat AS DOUBLE)) AS lat, radians(TRY_CAST(lon AS DOUBLE)) AS lon FROM places
  WHERE TRY_CAST(lat AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(lon AS DOUBLE) BETWEEN -180 AND 180
), distances AS (
  SELECT line_id, place, 2 * 6371000 * asin(sqrt(least(1.0,
    pow(sin((s.lat - p.lat) / 2), 2) + cos(p.lat) * cos(s.lat) * pow(sin((s.lon - p.lon) / 2), 2)))) AS distance_m
  FROM points p, sites s
)
SELECT line_id, arg_min(place, (distance_m, place)) AS place, min(distance_m) AS distance_m FROM distances GROUP BY line_id
"""

TRIP_PLACE_AS_OF_SQL = _PLACE_TRIPS + r"""
, replies AS (
  SELECT place_key AS place, response_id, fetched_at,
    rpad(CASE WHEN strpos(lat, '.') = 0 THEN lat || '.' ELSE lat END, 7, '0') || ',' ||
    rpad(CASE WHEN strpos(lon, '.') = 0 THEN lon || '.' ELSE lon END, 7, '0') AS cell
  FROM usable
), in_force AS (
  SELECT t.line_id, t.cell, r.place, arg_max(r.response_id, (r.fetched_at, r.response_id)) AS response_id,
    arg_max(r.cell, (r.fetched_at, r.response_id)) AS place_cell
  FROM records t JOIN replies r ON r.fetched_at <= t.pickup_ts WHERE t.cell IS NOT NULL GROUP BY 1, 2, 3
)
SELECT line_id, place, response_id FROM in_force WHERE cell = place_cell
"""
