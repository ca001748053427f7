-- One row per raw cast file (paths ending exactly in '.hex') with its count of distinct line numbers.
SELECT regexp_extract(path, '^cruises/([^/]+)/hex/([^/]+)\.hex$', 1) AS cruise_id,
       regexp_extract(path, '^cruises/([^/]+)/hex/([^/]+)\.hex$', 2) AS file_key,
       regexp_extract(path, '^cruises/[^/]+/hex/([^/]+)$', 1) AS file_name,
       path, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines
FROM hex_lines
WHERE regexp_matches(path, '^cruises/([^/]+)/hex/([^/]+)\.hex$')
GROUP BY path
