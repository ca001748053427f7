-- Depth of the first selected bin whose sigma exceeds the shallowest selected bin's sigma by > 0.03.
WITH sel AS (
  SELECT cruise_id, station_id, depth_m, rho - 1000.0 AS sigma,
         row_number() OVER (PARTITION BY cruise_id, station_id
                            ORDER BY dbar_bin NULLS FIRST, time_iso NULLS FIRST, filename NULLS FIRST, rho NULLS FIRST, depth_m NULLS FIRST) AS rk
  FROM profile_bins
  WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
), s0 AS (
  SELECT cruise_id, station_id, sigma AS s0 FROM sel WHERE rk = 1
), hit AS (
  SELECT sel.cruise_id, sel.station_id, arg_min(sel.depth_m, sel.rk) AS mld_m
  FROM sel JOIN s0 USING (cruise_id, station_id)
  WHERE sel.sigma - s0.s0 > 0.03
  GROUP BY sel.cruise_id, sel.station_id
)
SELECT s0.cruise_id, s0.station_id, hit.mld_m
FROM s0 LEFT JOIN hit USING (cruise_id, station_id)
