-- Landed dump files that cannot load, with their first bad line.
WITH landed AS (
  SELECT DISTINCT substr(path, 9) AS file_name FROM folder_listing
  WHERE starts_with(path, 'landing/')
    AND coalesce(regexp_full_match(substr(path, 9), 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
      AND try_strptime(substr(substr(path, 9), 11, 8), '%Y%m%d') IS NOT NULL
      AND TRY_CAST(substr(substr(path, 9), 20, 2) AS INTEGER) <= 23, false)
), l AS (
  SELECT DISTINCT file_name, line_no, line FROM dump_lines WHERE file_name IN (SELECT file_name FROM landed)
), s AS (SELECT *, string_split(line, ' ') AS f FROM l),
r AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 4 THEN 'field_count'
         WHEN length(f[1]) > 20 THEN 'domain_too_long'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'views_not_int'
         WHEN TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'views_overflow'
         WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'bytes_not_int'
         WHEN TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'bytes_overflow' END AS reason
  FROM s
), per_file AS (
  SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad,
         min(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_bad_line_no
  FROM r GROUP BY file_name
)
SELECT p.file_name, CAST(substr(p.file_name, 11, 8) AS INTEGER) AS date,
       CAST(substr(p.file_name, 20, 2) AS INTEGER) AS hour, p.n_lines, p.n_bad, p.first_bad_line_no,
       r.reason AS first_bad_reason, r.line AS first_bad_line
FROM per_file p JOIN r ON r.file_name = p.file_name AND r.line_no = p.first_bad_line_no
WHERE p.n_bad > 0
