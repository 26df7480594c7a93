-- Every bad line of valid dump names with the first reason that applies.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines
           WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
             AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
             AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23),
s AS (SELECT *, string_split(line, ' ') AS f FROM l),
r AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 4 THEN 'field_count'
         WHEN length(f[1]) > 20 THEN 'domain_too_long'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'views_not_int'
         WHEN TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'views_overflow'
         WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'bytes_not_int'
         WHEN TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'bytes_overflow' END AS reason
  FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
