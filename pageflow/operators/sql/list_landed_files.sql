-- Dump files in the landing folder that are ready to load.
WITH l AS (SELECT substr(path, 9) AS file_name, length, modified_at FROM folder_listing
           WHERE starts_with(path, 'landing/'))
SELECT file_name, CAST(substr(file_name, 11, 8) AS INTEGER) AS date, CAST(substr(file_name, 20, 2) AS INTEGER) AS hour,
       length, modified_at
FROM l
WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
  AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
  AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23
