-- Published reports with their rows, and whether their hour is in the ledger.
WITH reports AS (
  SELECT path, regexp_extract(path, '([0-9]{8})_', 1) AS day, CAST(regexp_extract(path, '_([0-9]+)', 1) AS INTEGER) AS hour
  FROM folder_listing WHERE regexp_full_match(path, 'reports/[0-9]{8}_([0-9]|1[0-9]|2[0-3])\.csv')
)
SELECT path, CAST(day AS INTEGER) AS date, hour,
       (SELECT count(DISTINCT line_no) FROM report_lines l WHERE l.path = reports.path AND line_no > 1) AS n_rows,
       printf('pageviews-%s-%02d0000.gz', day, hour) IN (SELECT file_name FROM file_ledger) AS loaded
FROM reports WHERE try_strptime(day, '%Y%m%d') IS NOT NULL
