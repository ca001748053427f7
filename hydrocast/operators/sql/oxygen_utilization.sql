-- Garcia and Gordon (1992) oxygen saturation (umol/kg) at SP and potential temperature, and AOU.
WITH s AS (
  SELECT cruise_id, station_id, filename, dbar_bin, time_iso, depth_m, SP, o2_final,
         ln((298.15 - 1.00024 * (theta / 1.00024)) / (273.15 + 1.00024 * (theta / 1.00024))) AS y
  FROM profile_bins
  WHERE dbar_bin BETWEEN 0 AND 600 AND NOT is_soak
), t AS (
  SELECT *, exp(5.80871 + y * (3.20291 + y * (4.17887 + y * (5.10006 + y * (-9.86643e-2 + y * 3.80369))))
                + SP * (-7.01577e-3 + y * (-7.70028e-3 + y * (-1.13864e-2 + y * -9.51519e-3)))
                - 2.75915e-7 * SP * SP) AS sat_o2
  FROM s
)
SELECT cruise_id, station_id, filename, dbar_bin, time_iso, depth_m, sat_o2, o2_final, sat_o2 - o2_final AS AOU
FROM t
