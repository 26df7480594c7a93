-- Committed loads of each hour in load order.
SELECT load_id, CAST(substr(file_name, 11, 8) AS INTEGER) AS date, CAST(substr(file_name, 20, 2) AS INTEGER) AS hour,
       CAST(row_number() OVER w AS INTEGER) AS version, kind, committed_at AS loaded_at,
       lead(committed_at) OVER w AS replaced_at
FROM load_log WHERE committed_at IS NOT NULL AND coalesce(regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz') AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23, false)
WINDOW w AS (PARTITION BY file_name ORDER BY load_id)
