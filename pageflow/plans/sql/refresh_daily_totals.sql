-- Daily page totals after every wholly good dump replaced its hour's rows.
WITH cand AS (
  SELECT DISTINCT file_name FROM dump_lines WHERE coalesce(regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
      AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
      AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23, false)
), s AS (
  SELECT file_name, string_split(line, ' ') AS f
  FROM (SELECT DISTINCT file_name, line_no, line FROM dump_lines WHERE file_name IN (SELECT file_name FROM cand))
), bad AS (
  SELECT DISTINCT file_name FROM s WHERE NOT coalesce(len(f) = 4 AND length(f[1]) <= 20
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
), acc AS (
  SELECT file_name, CAST(substr(file_name, 11, 8) AS INTEGER) AS date, CAST(substr(file_name, 20, 2) AS INTEGER) AS hour
  FROM cand WHERE file_name NOT IN (SELECT file_name FROM bad)
), rows_after AS (
  SELECT a.date, a.hour, s.f[1] AS domain, s.f[2] AS page, CAST(s.f[3] AS INTEGER) AS views
  FROM s JOIN acc a USING (file_name)
  WHERE s.f[2] NOT IN (SELECT page FROM blocklist)
  UNION ALL
  SELECT date, hour, domain, page, page_view_count FROM page_view_facts f
  WHERE EXISTS (SELECT 1 FROM file_ledger l WHERE l.date = f.date AND l.hour = f.hour)
    AND NOT EXISTS (SELECT 1 FROM acc x WHERE x.date = f.date AND x.hour = f.hour)
)
SELECT date, domain, page, CAST(sum(views) AS BIGINT) AS total_views, count(DISTINCT hour) AS n_hours
FROM rows_after GROUP BY date, domain, page
