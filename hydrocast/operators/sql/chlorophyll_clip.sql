-- Chlorophyll of the default selection with negatives set to zero.
SELECT cruise_id, station_id, filename, dbar_bin, time_iso,
       CASE WHEN chl_final < 0 THEN 0.0 ELSE chl_final END AS chl_final
FROM profile_bins
WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
