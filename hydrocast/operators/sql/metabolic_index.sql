-- Metabolic index: oxygen over the Arrhenius demand term at ITS-90 potential temperature.
WITH t AS (
  SELECT cruise_id, station_id, filename, dbar_bin, time_iso, depth_m,
         o2_final / exp(-0.45 / (8.617e-5 * (theta / 1.00024 + 273.15))) / 1e6 AS phi
  FROM profile_bins
  WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
)
SELECT cruise_id, station_id, filename, dbar_bin, time_iso, depth_m, phi, phi < 1 AS below_one FROM t
