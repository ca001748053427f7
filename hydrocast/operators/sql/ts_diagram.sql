-- Temperature-salinity points of the default selection.
SELECT cruise_id, station_id, filename, dbar_bin, time_iso, rho - 1000.0 AS sigma, SP, theta, depth_m
FROM profile_bins
WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
