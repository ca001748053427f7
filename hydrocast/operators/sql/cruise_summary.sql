-- Per cruise and station cast over all bins: smallest position, first time, deepest bin, share of good bins.
WITH g AS (
  SELECT cruise_id, station_id, wf_cast, sb_cast, min(lat) AS lat, min(lon) AS lon, min(time_iso) AS start_time,
         CAST(round(max(depth_m), 1) AS DECIMAL(10, 1)) AS max_depth_m,
         round(100.0 * count(*) FILTER (WHERE qc_flag = 1) / count(*), 1) AS health_pct
  FROM profile_bins
  GROUP BY cruise_id, station_id, wf_cast, sb_cast
)
SELECT *, row_number() OVER (PARTITION BY cruise_id
                             ORDER BY start_time NULLS FIRST, station_id NULLS FIRST, wf_cast NULLS FIRST,
                                      sb_cast NULLS FIRST) AS start_rank
FROM g
