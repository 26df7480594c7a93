-- File name, hour and clean address of every download url.
WITH u AS (SELECT DISTINCT url, regexp_extract(url, '[^/]*$') AS file_name FROM fetch_attempts),
v AS (SELECT *, coalesce(regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
          AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
          AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23, false) AS valid FROM u)
SELECT url, file_name, CASE WHEN valid THEN CAST(substr(file_name, 11, 8) AS INTEGER) END AS date,
       CASE WHEN valid THEN CAST(substr(file_name, 20, 2) AS INTEGER) END AS hour,
       regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://)?', 1)
         || regexp_replace(substr(url, length(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://)?', 1)) + 1),
                           '/{2,}', '/', 'g') AS clean_url
FROM v
