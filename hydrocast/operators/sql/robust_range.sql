-- Exact 2nd and 98th percentiles (linear between order statistics) of each cruise's section points.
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
), track AS (
  SELECT cruise_id, station_id,
         sum(leg) OVER (PARTITION BY cruise_id ORDER BY station_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dist_km
  FROM legs
), pts AS (
  SELECT s.cruise_id, s.station_id, s.filename, s.dbar_bin, s.time_iso, t.dist_km, s.depth_m,
         s.theta, s.in_situ_temp, s.SP, s.rho - 1000.0 AS sigma, s.o2_final, s.ph_final, s.chl_final
  FROM sel s JOIN track t USING (cruise_id, station_id)
), long AS (
  SELECT cruise_id, 'theta' AS variable, station_id, filename, dbar_bin, time_iso, dist_km, depth_m, theta AS value FROM pts
  UNION ALL SELECT cruise_id, 'in_situ_temp', station_id, filename, dbar_bin, time_iso, dist_km, depth_m, in_situ_temp FROM pts
  UNION ALL SELECT cruise_id, 'SP', station_id, filename, dbar_bin, time_iso, dist_km, depth_m, SP FROM pts
  UNION ALL SELECT cruise_id, 'sigma', station_id, filename, dbar_bin, time_iso, dist_km, depth_m, sigma FROM pts
  UNION ALL SELECT cruise_id, 'o2_final', station_id, filename, dbar_bin, time_iso, dist_km, depth_m, o2_final FROM pts
  UNION ALL SELECT cruise_id, 'ph_final', station_id, filename, dbar_bin, time_iso, dist_km, depth_m, ph_final FROM pts
  UNION ALL SELECT cruise_id, 'chl_final', station_id, filename, dbar_bin, time_iso, dist_km, depth_m, chl_final FROM pts
), ok AS (
  SELECT * FROM long WHERE dist_km IS NOT NULL AND depth_m IS NOT NULL AND value IS NOT NULL
), points AS (
  SELECT * FROM ok
  WHERE (cruise_id, variable) IN (SELECT cruise_id, variable FROM ok GROUP BY cruise_id, variable HAVING count(*) >= 10)
)
SELECT cruise_id, variable, quantile_cont(value, 0.02) AS p02, quantile_cont(value, 0.98) AS p98
FROM points GROUP BY cruise_id, variable
