-- Latest earlier cast within 50 km by comparing all casts, then mean differences over shared deep bins.
WITH casts AS (
    SELECT cruise_id, filename, min(time_iso) AS t, min(lat) AS lat, min(lon) AS lon
    FROM profile_bins
    GROUP BY ALL
    HAVING bool_or(NOT is_soak AND qc_flag < 3 AND dbar_bin >= 200)
), deep AS (
    SELECT cruise_id, filename, dbar_bin, variable, avg(value) AS value
    FROM (
        UNPIVOT (SELECT cruise_id, filename, dbar_bin, SP, theta, o2_final, ph_final
                 FROM profile_bins WHERE NOT is_soak AND qc_flag < 3 AND dbar_bin >= 200)
        ON SP, theta, o2_final, ph_final INTO NAME variable VALUE value)
    WHERE NOT isnan(value)
    GROUP BY ALL
), near AS (
    SELECT a.cruise_id, a.filename, b.cruise_id AS prev_cruise_id, b.filename AS prev_filename, b.t,
           2 * 6371.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) AS distance_km
    FROM casts a JOIN casts b ON b.t < a.t
), latest AS (
    SELECT * EXCLUDE (t)
    FROM near WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY cruise_id, filename ORDER BY t DESC, prev_cruise_id, prev_filename) = 1
)
SELECT p.cruise_id, p.filename, v.variable, p.prev_cruise_id, p.prev_filename, p.distance_km,
       count(b.value - a.value) AS n_bins, avg(a.value - b.value) AS mean_diff
FROM latest p
CROSS JOIN (VALUES ('SP'), ('theta'), ('o2_final'), ('ph_final')) v(variable)
LEFT JOIN deep a ON a.cruise_id = p.cruise_id AND a.filename = p.filename AND a.variable = v.variable
LEFT JOIN deep b ON b.cruise_id = p.prev_cruise_id AND b.filename = p.prev_filename AND b.variable = v.variable AND b.dbar_bin = a.dbar_bin
GROUP BY ALL
