-- Per-file page totals outside the 32-bit range.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines
           WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
             AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
             AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23),
s AS (SELECT file_name, string_split(line, ' ') AS f FROM l),
g AS (
  SELECT file_name, f[1] AS domain, f[2] AS page, sum(CAST(TRY_CAST(f[3] AS INTEGER) AS BIGINT))::BIGINT AS total_views
  FROM s WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM g WHERE total_views > 2147483647 OR total_views < -2147483648
