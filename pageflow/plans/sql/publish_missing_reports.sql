-- Rows of the reports of loaded hours of 2024-02-26 to 2024-03-05 that had none.
WITH hours AS (
  SELECT DISTINCT date, hour FROM file_ledger
  WHERE CAST(date AS BIGINT) * 100 + hour >= 2024022600 AND CAST(date AS BIGINT) * 100 + hour < 2024030500
    AND 'reports/' || CAST(date AS VARCHAR) || '_' || CAST(hour AS VARCHAR) || '.csv' NOT IN (SELECT path FROM folder_listing)
), report_facts AS (
  SELECT f.* FROM page_view_facts f SEMI JOIN hours h ON f.date = h.date AND f.hour = h.hour
), ranked AS (
  SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count,
         row_number() OVER (PARTITION BY date, hour, domain ORDER BY sum(page_view_count) DESC, page) AS rn
  FROM report_facts GROUP BY date, hour, domain, page
)
SELECT CAST(date AS VARCHAR) || '_' || CAST(hour AS VARCHAR) AS report_name, page, domain, total_page_count
FROM ranked WHERE rn <= 25
