-- The fact table after day-by-day ingest over 2024-02-26 to 2024-03-05: one ingest of the span.
WITH cand AS (
  SELECT DISTINCT substr(path, 9) AS file_name FROM folder_listing
  WHERE starts_with(path, 'landing/') AND coalesce(regexp_full_match(substr(path, 9), 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
      AND try_strptime(substr(substr(path, 9), 11, 8), '%Y%m%d') IS NOT NULL
      AND TRY_CAST(substr(substr(path, 9), 20, 2) AS INTEGER) <= 23, false) AND substr(path, 9) NOT IN (SELECT file_name FROM file_ledger) AND substr(path, 19, 8) BETWEEN '20240226' AND '20240304'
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
), new_rows AS (
  SELECT a.date, a.hour, s.f[1] AS domain, s.f[2] AS page, CAST(s.f[3] AS INTEGER) AS page_view_count
  FROM s JOIN acc a USING (file_name)
  WHERE s.f[2] NOT IN (SELECT page FROM blocklist)
)
SELECT date, hour, domain, page, page_view_count FROM page_view_facts f
WHERE NOT EXISTS (SELECT 1 FROM acc x WHERE x.date = f.date AND x.hour = f.hour)
UNION ALL
SELECT date, hour, domain, page, page_view_count FROM new_rows
