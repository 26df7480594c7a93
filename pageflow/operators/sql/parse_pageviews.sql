-- Every distinct dump line split into typed fields with a good flag.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines),
s AS (SELECT file_name, line_no, string_split(line, ' ') AS f FROM l),
t AS (
  SELECT file_name, line_no, len(f) = 4 AS four,
         CASE WHEN len(f) = 4 THEN f[1] END AS domain, CASE WHEN len(f) = 4 THEN f[2] END AS page,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS v,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS b
  FROM s
)
SELECT file_name, line_no, domain, page, v AS page_view_count, b AS bytes,
       coalesce(four AND length(domain) <= 20 AND v IS NOT NULL AND b IS NOT NULL, false) AS good
FROM t
