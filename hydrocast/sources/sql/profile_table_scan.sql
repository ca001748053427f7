-- Every stored bin of every cruise, unchanged.
SELECT station_id, station_name, sb_cast, wf_cast, dbar_bin, depth_m, is_soak, time_iso, rho, SP, theta,
       o2_final, ph_final, chl_final, in_situ_temp, lat, lon, qc_flag, cruise_id, filename
FROM profile_bins
