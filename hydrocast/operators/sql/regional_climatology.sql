-- Each cast averaged per 10 dbar layer, then mean and deviation of casts per 5 degree cell, month and layer.
WITH places AS (
    SELECT cruise_id, station_id, filename, month(min(time_iso)) AS month, floor(min(lat) / 5) * 5 AS lat_from,
           floor((min(lon) - 360 * floor((min(lon) + 180) / 360)) / 5) * 5 AS lon_from
    FROM profile_bins GROUP BY ALL
), layers AS (
    SELECT cruise_id, station_id, filename, floor(dbar_bin / 10) * 10 AS dbar_from, variable, avg(value) AS value
    FROM (
        UNPIVOT (SELECT cruise_id, station_id, filename, dbar_bin, theta, SP, o2_final, ph_final
                 FROM profile_bins WHERE NOT is_soak AND qc_flag < 3)
        ON theta, SP, o2_final, ph_final INTO NAME variable VALUE value)
    WHERE NOT isnan(value)
    GROUP BY ALL
)
SELECT lat_from, lon_from, month, dbar_from, variable, count(*) AS n_casts, count(DISTINCT cruise_id) AS n_cruises,
       avg(value) AS mean, stddev_samp(value) AS sd
FROM layers JOIN places USING (cruise_id, station_id, filename)
GROUP BY ALL
