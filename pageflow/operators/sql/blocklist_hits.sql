-- Lines and views the blocklist removes, per blocked page and line domain.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines
           WHERE regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
             AND try_strptime(substr(file_name, 11, 8), '%Y%m%d') IS NOT NULL
             AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) <= 23),
s AS (SELECT string_split(line, ' ') AS f FROM l)
SELECT f[2] AS page, f[1] AS domain, count(*) AS n_lines, sum(TRY_CAST(f[3] AS INTEGER))::BIGINT AS views
FROM s
WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND f[2] IN (SELECT page FROM blocklist)
GROUP BY f[2], f[1]
