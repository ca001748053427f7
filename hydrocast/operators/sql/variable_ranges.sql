-- Display ranges per station: five measures padded by 5 % of the span, depth unpadded.
WITH sel AS (
  SELECT cruise_id, station_id, ph_final, o2_final, SP, in_situ_temp,
         CASE WHEN chl_final < 0 THEN 0.0 ELSE chl_final END AS chl_final, depth_m
  FROM profile_bins
  WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
), long AS (
  SELECT cruise_id, station_id, 'ph_final' AS variable, ph_final AS value FROM sel
  UNION ALL SELECT cruise_id, station_id, 'o2_final', o2_final FROM sel
  UNION ALL SELECT cruise_id, station_id, 'SP', SP FROM sel
  UNION ALL SELECT cruise_id, station_id, 'in_situ_temp', in_situ_temp FROM sel
  UNION ALL SELECT cruise_id, station_id, 'chl_final', chl_final FROM sel
  UNION ALL SELECT cruise_id, station_id, 'depth_m', depth_m FROM sel
), agg AS (
  SELECT cruise_id, station_id, variable, min(value) AS m, max(value) AS mx FROM long
  GROUP BY cruise_id, station_id, variable
)
SELECT cruise_id, station_id, variable,
       CASE WHEN variable = 'depth_m' THEN m WHEN m IS NULL THEN 0.0 WHEN mx = m THEN m - 1.0
            ELSE m - 0.05 * (mx - m) END AS lo,
       CASE WHEN variable = 'depth_m' THEN mx WHEN m IS NULL THEN 1.0 WHEN mx = m THEN m + 1.0
            ELSE mx + 0.05 * (mx - m) END AS hi
FROM agg
