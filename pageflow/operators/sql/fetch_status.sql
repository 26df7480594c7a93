-- One outcome per downloaded file.
WITH a AS (
  SELECT *, regexp_extract(url, '[^/]*$') AS file_name,
         coalesce(status_code = 200 AND error IS NULL, false) AS ok
  FROM fetch_attempts
), s AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY attempted_at, attempt_id) AS seq FROM a
), f AS (
  SELECT *, min(CASE WHEN ok THEN seq END) OVER (PARTITION BY file_name) AS ok_seq FROM s
), c AS (SELECT * FROM f WHERE ok_seq IS NULL OR seq <= ok_seq)
SELECT file_name, bool_or(ok) AS ok, count(*) AS attempts,
       max(CASE WHEN seq = last_seq THEN status_code END) AS last_status,
       max(CASE WHEN seq = last_seq THEN error END) AS last_error
FROM (SELECT *, max(seq) OVER (PARTITION BY file_name) AS last_seq FROM c) GROUP BY file_name
