-- Every distinct file name seen, with date and hour when it is a valid dump name.
WITH n AS (SELECT DISTINCT file_name FROM dump_lines),
v AS (SELECT file_name, coalesce(regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
          AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
          AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23, false) AS valid FROM n)
SELECT file_name, CASE WHEN valid THEN CAST(substr(file_name, 11, 8) AS INTEGER) END AS date,
       CASE WHEN valid THEN CAST(substr(file_name, 20, 2) AS INTEGER) END AS hour, valid
FROM v
