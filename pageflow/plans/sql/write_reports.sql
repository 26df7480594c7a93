-- Lines of the CSV report of every ledger hour.
WITH hours AS (SELECT DISTINCT date, hour FROM file_ledger),
report_facts AS (
  SELECT f.* FROM page_view_facts f SEMI JOIN hours h ON f.date = h.date AND f.hour = h.hour
), ranked AS (
  SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count,
         row_number() OVER (PARTITION BY date, hour, domain ORDER BY sum(page_view_count) DESC, page) AS rn
  FROM report_facts GROUP BY date, hour, domain, page
), kept AS (
  SELECT date, hour, domain, page, total_page_count,
    CASE WHEN page = '' OR regexp_matches(page, '[,"\r\n]') THEN '"' || replace(page, '"', '""') || '"' ELSE page END
    || ',' ||
    CASE WHEN domain = '' OR regexp_matches(domain, '[,"\r\n]') THEN '"' || replace(domain, '"', '""') || '"' ELSE domain END
    || ',' || CAST(total_page_count AS VARCHAR) AS text
  FROM ranked WHERE rn <= 25
)
SELECT CAST(date AS VARCHAR) || '_' || CAST(hour AS VARCHAR) || '.csv' AS file_name, 1 AS line_no,
       'page,domain,total_page_count' AS text
FROM hours
UNION ALL
SELECT CAST(date AS VARCHAR) || '_' || CAST(hour AS VARCHAR) || '.csv',
       CAST(1 + row_number() OVER (PARTITION BY date, hour ORDER BY domain, total_page_count DESC, page) AS INTEGER),
       text
FROM kept
