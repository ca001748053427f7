-- All pairs of casts within 60 seconds and 1 km, with their mean temperature difference.
WITH archive AS (
    SELECT * FROM profile_rebuilds
    UNION ALL BY NAME
    SELECT * FROM profile_bins WHERE cruise_id NOT IN (SELECT cruise_id FROM profile_rebuilds)
), casts AS (
    SELECT cruise_id, station_id, filename, min(time_iso) AS t, min(lat) AS lat, min(lon) AS lon FROM archive GROUP BY ALL
), temperatures AS (
    SELECT cruise_id, station_id, filename, dbar_bin, avg(theta) AS theta
    FROM archive WHERE NOT is_soak AND theta IS NOT NULL AND NOT isnan(theta) GROUP BY ALL
), pairs AS (
    SELECT a.cruise_id, a.station_id, a.filename, b.cruise_id AS dup_cruise_id, b.station_id AS dup_station_id, b.filename AS dup_filename
    FROM casts a JOIN casts b
      ON (a.cruise_id, a.station_id, a.filename) < (b.cruise_id, b.station_id, b.filename)
     AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 60000000
     AND 2 * 6371.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) <= 1
)
SELECT p.*, count(b.theta) AS n_bins, avg(abs(a.theta - b.theta)) AS mean_abs_dtheta
FROM pairs p
LEFT JOIN temperatures a ON (a.cruise_id, a.station_id, a.filename) = (p.cruise_id, p.station_id, p.filename)
LEFT JOIN temperatures b ON (b.cruise_id, b.station_id, b.filename) = (p.dup_cruise_id, p.dup_station_id, p.dup_filename) AND b.dbar_bin = a.dbar_bin
GROUP BY ALL
