-- Default selection (bins 0..600, all flags, soak hidden) ranked within each station.
SELECT station_id, station_name, sb_cast, wf_cast, dbar_bin, depth_m, is_soak, time_iso, rho, SP, theta,
       o2_final, ph_final, chl_final, in_situ_temp, lat, lon, qc_flag, cruise_id, filename,
       row_number() OVER (PARTITION BY cruise_id, station_id
                          ORDER BY dbar_bin NULLS FIRST, time_iso NULLS FIRST, filename NULLS FIRST,
                                   is_soak NULLS FIRST, depth_m NULLS FIRST, qc_flag NULLS FIRST,
                                   rho NULLS FIRST, SP NULLS FIRST, theta NULLS FIRST,
                                   o2_final NULLS FIRST, ph_final NULLS FIRST, chl_final NULLS FIRST,
                                   in_situ_temp NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
                                   station_name NULLS FIRST, sb_cast NULLS FIRST, wf_cast NULLS FIRST) AS row_rank
FROM profile_bins
WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
