-- Distinct stations per cruise with the integer of the last run of digits in the id (0 if none).
SELECT cruise_id, station_id,
       CASE WHEN regexp_extract(station_id, '([0-9]+)[^0-9]*$', 1) = '' THEN 0
            ELSE TRY_CAST(regexp_extract(station_id, '([0-9]+)[^0-9]*$', 1) AS BIGINT) END AS sort_key
FROM (SELECT DISTINCT cruise_id, station_id FROM profile_bins)
