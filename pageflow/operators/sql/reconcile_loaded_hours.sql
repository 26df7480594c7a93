-- Expected and stored rows of each loaded file, numbered so that repeats pair up.
WITH files AS (
  SELECT * FROM file_ledger WHERE file_name IN (SELECT file_name FROM dump_lines)
), s AS (
  SELECT file_name, string_split(line, ' ') AS f FROM (SELECT DISTINCT file_name, line_no, line FROM dump_lines)
  WHERE file_name IN (SELECT file_name FROM files)
), expected AS (
  SELECT file_name, domain, page, views, row_number() OVER (PARTITION BY file_name, domain, page, views) AS i
  FROM (SELECT file_name, f[1] AS domain, f[2] AS page, TRY_CAST(f[3] AS INTEGER) AS views FROM s
        WHERE coalesce(len(f) = 4 AND length(f[1]) <= 20
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false))
  WHERE page NOT IN (SELECT page FROM blocklist)
), stored AS (
  SELECT file_name, domain, page, page_view_count AS views,
         row_number() OVER (PARTITION BY file_name, domain, page, page_view_count) AS i
  FROM page_view_facts JOIN files USING (date, hour)
), paired AS (
  SELECT coalesce(e.file_name, s.file_name) AS file_name, e.i IS NOT NULL AS expected, s.i IS NOT NULL AS stored
  FROM expected e FULL JOIN stored s USING (file_name, domain, page, views, i)
)
SELECT files.file_name, count(*) FILTER (expected) AS n_expected, count(*) FILTER (stored) AS n_stored,
       count(*) FILTER (expected AND NOT stored) AS n_missing, count(*) FILTER (stored AND NOT expected) AS n_surplus
FROM files LEFT JOIN paired USING (file_name) GROUP BY files.file_name
