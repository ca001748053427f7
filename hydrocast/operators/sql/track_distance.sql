-- Stations of each cruise in order of first time, positioned at their first bin, great-circle legs summed.
WITH sel AS (
  SELECT * FROM profile_bins WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
), ranked AS (
  SELECT cruise_id, station_id, lat, lon, time_iso,
         row_number() OVER (PARTITION BY cruise_id, station_id
                            ORDER BY dbar_bin NULLS FIRST, time_iso NULLS FIRST, filename NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS rk
  FROM sel
), st AS (
  SELECT cruise_id, station_id, min(time_iso) AS t0, arg_min(lat, rk) AS lat, arg_min(lon, rk) AS lon
  FROM ranked GROUP BY cruise_id, station_id
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY cruise_id ORDER BY t0 NULLS FIRST, station_id) AS station_order,
         lag(lat) OVER (PARTITION BY cruise_id ORDER BY t0 NULLS FIRST, station_id) AS plat,
         lag(lon) OVER (PARTITION BY cruise_id ORDER BY t0 NULLS FIRST, station_id) AS plon
  FROM st
), legs AS (
  SELECT *, coalesce(2 * 6371.0 * asin(sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2))), 0.0) AS leg
  FROM ordered
)
SELECT cruise_id, station_id, station_order, lat, lon,
       sum(leg) OVER (PARTITION BY cruise_id ORDER BY station_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dist_km
FROM legs
