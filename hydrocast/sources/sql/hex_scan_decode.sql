-- Scans of every well-formed cast: first arrival of each line, lines after the first *END*, seven hex fields.
WITH first_arrival AS (
  SELECT path, line_no,
         regexp_replace(arg_min(text, (received_ts, line_id)), '\s+$', '') AS text
  FROM hex_lines
  WHERE regexp_matches(path, '^cruises/([^/]+)/hex/([^/]+)\.hex$')
  GROUP BY path, line_no
), ends AS (
  SELECT path, min(line_no) FILTER (WHERE starts_with(text, '*END*')) AS end_no FROM first_arrival GROUP BY path
), scans AS (
  SELECT f.path, f.line_no, f.text
  FROM first_arrival f JOIN ends e USING (path)
  WHERE e.end_no IS NOT NULL AND f.line_no > e.end_no AND f.text <> ''
), good AS (
  SELECT path FROM scans GROUP BY path
  HAVING bool_and(regexp_matches(text, '^[0-9A-Fa-f]{34}$'))
)
SELECT regexp_extract(path, '^cruises/([^/]+)/hex/([^/]+)\.hex$', 1) AS cruise_id,
       regexp_extract(path, '^cruises/([^/]+)/hex/([^/]+)\.hex$', 2) AS file_key,
       CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS BIGINT) AS scan_idx,
       CAST(('0x' || substr(text, 1, 6)) AS BIGINT) AS temp_counts,
       CAST(('0x' || substr(text, 7, 6)) AS BIGINT) / CAST(256 AS DOUBLE) AS cond_hz,
       CAST(('0x' || substr(text, 13, 6)) AS BIGINT) AS pres_counts,
       CAST(('0x' || substr(text, 19, 4)) AS BIGINT) / CAST(13107 AS DOUBLE) AS pres_temp_v,
       CAST(('0x' || substr(text, 23, 4)) AS BIGINT) / CAST(13107 AS DOUBLE) AS o2_v,
       CAST(('0x' || substr(text, 27, 4)) AS BIGINT) / CAST(13107 AS DOUBLE) AS ph_v,
       CAST(('0x' || substr(text, 31, 4)) AS BIGINT) / CAST(13107 AS DOUBLE) AS chl_v
FROM scans WHERE path IN (SELECT path FROM good)
