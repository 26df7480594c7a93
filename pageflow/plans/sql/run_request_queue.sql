-- What the first request covering each hour loads and reports there.
WITH requests AS (
  SELECT *, (start_date IS NULL)::INT + (end_date IS NULL)::INT + (start_hour IS NULL)::INT + (end_hour IS NULL)::INT AS n_missing,
         CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d') END AS start_day,
         CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d') END AS end_day
  FROM run_requests
), ranges AS (
  SELECT request_id, requested_at, date_trunc('hour', requested_at) - INTERVAL 24 HOUR AS lo,
         date_trunc('hour', requested_at) AS hi FROM requests WHERE n_missing = 4
  UNION ALL
  SELECT request_id, requested_at, start_day + start_hour * INTERVAL 1 HOUR, end_day + end_hour * INTERVAL 1 HOUR
  FROM requests WHERE start_day IS NOT NULL AND end_day IS NOT NULL
    AND start_hour BETWEEN 0 AND 23 AND end_hour BETWEEN 0 AND 23
), hours AS (
  SELECT arg_min(request_id, (requested_at, request_id)) AS request_id, hour_start
  FROM (SELECT request_id, requested_at, unnest(generate_series(lo, hi - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
        FROM ranges WHERE lo < hi)
  GROUP BY hour_start
), named AS (
  SELECT *, 'pageviews-' || strftime(hour_start, '%Y%m%d-%H') || '0000.gz' AS file_name,
         'reports/' || strftime(hour_start, '%Y%m%d_') || CAST(hour(hour_start) AS VARCHAR) || '.csv' AS report
  FROM hours
), bad AS (
  SELECT DISTINCT file_name FROM (SELECT file_name, string_split(line, ' ') AS f FROM dump_lines)
  WHERE NOT coalesce(len(f) = 4 AND length(f[1]) <= 20
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
), done AS (
  SELECT *, file_name NOT IN (SELECT file_name FROM file_ledger)
            AND 'landing/' || file_name IN (SELECT path FROM folder_listing)
            AND file_name NOT IN (SELECT file_name FROM bad) AS loaded
  FROM named
), judged AS (
  SELECT *, (loaded OR file_name IN (SELECT file_name FROM file_ledger))
            AND report NOT IN (SELECT path FROM folder_listing) AS reported
  FROM done
)
SELECT request_id, hour_start, loaded, reported FROM judged WHERE loaded OR reported
