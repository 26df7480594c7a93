-- The range of run requests given without bounds.
WITH r AS (
  SELECT *, (start_date IS NULL)::INT + (end_date IS NULL)::INT + (start_hour IS NULL)::INT
            + (end_hour IS NULL)::INT AS nmiss
  FROM run_requests
), v AS (
  SELECT request_id, requested_at,
    CASE WHEN nmiss = 4 THEN date_trunc('hour', requested_at) - INTERVAL 24 HOUR
         ELSE try_strptime(start_date, '%Y%m%d') + to_hours(start_hour) END AS range_start,
    CASE WHEN nmiss = 4 THEN date_trunc('hour', requested_at)
         ELSE try_strptime(end_date, '%Y%m%d') + to_hours(end_hour) END AS range_end
  FROM r
  WHERE nmiss = 4 OR (nmiss = 0
        AND regexp_full_match(start_date, '[0-9]{8}') AND try_strptime(start_date, '%Y%m%d') IS NOT NULL
        AND regexp_full_match(end_date, '[0-9]{8}') AND try_strptime(end_date, '%Y%m%d') IS NOT NULL
        AND start_hour BETWEEN 0 AND 23 AND end_hour BETWEEN 0 AND 23)
), spine AS (
  SELECT request_id, CAST(hour_start AS TIMESTAMP) AS hour_start,
         CAST(strftime(hour_start, '%Y%m%d') AS INTEGER) AS date, CAST(hour(hour_start) AS INTEGER) AS hour,
         'pageviews-' || strftime(hour_start, '%Y%m%d') || '-' || strftime(hour_start, '%H') || '0000.gz' AS file_name,
         strftime(hour_start, '%Y%m%d') || '_' || CAST(hour(hour_start) AS VARCHAR) AS report_name
  FROM (SELECT request_id, unnest(generate_series(range_start, range_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR))
          AS hour_start FROM v WHERE range_end > range_start)
)
SELECT v.request_id, CAST(v.range_start AS TIMESTAMP) AS range_start, CAST(v.range_end AS TIMESTAMP) AS range_end
FROM v JOIN r USING (request_id) WHERE r.nmiss = 4
