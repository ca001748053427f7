-- Long-form depth series of six variables (chlorophyll clipped at zero).
WITH sel AS (
  SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, theta, in_situ_temp, SP, o2_final,
         ph_final, CASE WHEN chl_final < 0 THEN 0.0 ELSE chl_final END AS chl_final
  FROM profile_bins
  WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
)
SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, 'theta' AS variable, theta AS value FROM sel
UNION ALL SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, 'in_situ_temp', in_situ_temp FROM sel
UNION ALL SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, 'SP', SP FROM sel
UNION ALL SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, 'o2_final', o2_final FROM sel
UNION ALL SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, 'ph_final', ph_final FROM sel
UNION ALL SELECT cruise_id, station_id, filename, dbar_bin, depth_m, time_iso, 'chl_final', chl_final FROM sel
