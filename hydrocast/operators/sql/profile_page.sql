-- The ranked default selection in pages of fifteen rows.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY cruise_id, station_id
                               ORDER BY dbar_bin NULLS FIRST, time_iso NULLS FIRST, filename NULLS FIRST,
                                        is_soak NULLS FIRST, depth_m NULLS FIRST, qc_flag NULLS FIRST,
                                        rho NULLS FIRST, SP NULLS FIRST, theta NULLS FIRST,
                                        o2_final NULLS FIRST, ph_final NULLS FIRST, chl_final NULLS FIRST,
                                        in_situ_temp NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
                                        station_name NULLS FIRST, sb_cast NULLS FIRST, wf_cast NULLS FIRST) AS row_rank
  FROM profile_bins
  WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
)
SELECT cruise_id, station_id, filename, dbar_bin, time_iso, depth_m, SP, theta, rho, o2_final, ph_final,
       chl_final, in_situ_temp, qc_flag, row_rank, CAST(floor((row_rank - 1) / 15) + 1 AS BIGINT) AS page
FROM r
