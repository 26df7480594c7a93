-- Failed download attempts per day and kind of failure.
SELECT CAST(attempted_at AS DATE) AS day, coalesce(error, 'status_' || CAST(status_code AS VARCHAR)) AS kind,
       count(*) AS n_attempts, count(DISTINCT regexp_extract(url, '[^/]*$')) AS n_files
FROM fetch_attempts
WHERE NOT coalesce(status_code = 200 AND error IS NULL, false)
GROUP BY ALL
