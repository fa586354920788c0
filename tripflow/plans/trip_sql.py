"""DuckDB statement of how trip lines are parsed, shared by the check SQL of the trip jobs.

``TRIP_PARTS_CTE`` defines the view ``parts``: one row per trip line with
n_fields, pickup_ts, dow, hour12, hour24, cell, amount, is_record and reason,
following the same rules as ``tripflow.operators.trips``.
"""

TRIP_PARTS_CTE = r"""
WITH stripped AS (
  SELECT line_id, file, received_at, line, regexp_replace(line, ',+$', '') AS s FROM trip_lines
), arr AS (
  SELECT *, CASE WHEN s = '' AND line <> '' THEN CAST([] AS VARCHAR[]) ELSE string_split(s, ',') END AS f FROM stripped
), fields AS (
  SELECT line_id, file, received_at, line, CAST(len(f) AS INTEGER) AS n_fields,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t1,
    regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2,
    regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t4,
    f[10] AS lon_raw, f[11] AS lat_raw,
    regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lon_t,
    regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lat_t,
    regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t18
  FROM arr
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(t1, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(replace(t1, '/', '-'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_ts,
    CASE WHEN length(lat_raw) > 8 AND length(lon_raw) > 8 AND length(lat_t) >= 7 AND length(lon_t) >= 7
         THEN substr(lat_t, 1, 7) || ',' || substr(lon_t, 1, 7) END AS cell,
    CASE WHEN length(lat_raw) > 8 AND length(lon_raw) > 8 AND length(lat_t) >= 7 AND length(lon_t) >= 7
         THEN substr(lat_t, 1, 6) || ',' || substr(lon_t, 1, 6) END AS coarse_cell,
    CASE WHEN regexp_full_match(t18, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t18 AS FLOAT) END AS amount
  FROM fields
), parts AS (
  SELECT line_id, file, received_at, line, n_fields, pickup_ts,
    CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS dow,
    CAST(hour(pickup_ts) % 12 AS INTEGER) AS hour12,
    CAST(hour(pickup_ts) AS INTEGER) AS hour24,
    cell, coarse_cell, amount,
    (n_fields >= 6 AND coalesce(t4 <> 'trip_distance', true)) AS is_record,
    CASE WHEN n_fields < 6 THEN 'few_fields'
         WHEN t4 = 'trip_distance' THEN 'header'
         WHEN length(t1) <= 2 THEN 'no_pickup'
         WHEN pickup_ts IS NULL THEN 'bad_pickup'
         WHEN n_fields < 11 THEN 'no_dropoff'
         WHEN cell IS NULL THEN 'bad_dropoff'
         WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM typed
), records AS (
  SELECT * FROM parts WHERE is_record
)
"""
