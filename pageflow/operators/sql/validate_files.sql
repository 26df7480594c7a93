-- Per valid dump file: lines, bad lines and whether it may load.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines
           WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
             AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
             AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23),
s AS (SELECT *, string_split(line, ' ') AS f FROM l),
g AS (
  SELECT *, coalesce(len(f) = 4 AND length(f[1]) <= 20
          AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
          AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false) AS good
  FROM s
)
SELECT file_name, CAST(substr(file_name, 11, 8) AS INTEGER) AS date, CAST(substr(file_name, 20, 2) AS INTEGER) AS hour,
       count(*) AS n_lines, count(*) FILTER (WHERE NOT good) AS n_bad,
       count(*) FILTER (WHERE NOT good) = 0 AS accepted
FROM g GROUP BY file_name
