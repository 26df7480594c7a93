-- Dump files that arrived more than six hours after their hour ended.
WITH f AS (
  SELECT file_name, min(landed_at) AS arrived,
         strptime(substr(file_name, 11, 8), '%Y%m%d') + to_hours(CAST(substr(file_name, 20, 2) AS INTEGER) + 1) AS hour_end
  FROM dump_lines
  WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
    AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
    AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23
  GROUP BY file_name
)
SELECT file_name, arrived, CAST(floor(epoch(arrived - hour_end) / 60) AS BIGINT) AS delay_minutes
FROM f WHERE epoch(arrived - hour_end) > 6 * 3600
