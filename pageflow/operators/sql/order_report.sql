-- Top 25 pages per domain and hour, numbered in published report order.
WITH totals AS (
  SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count
  FROM page_view_facts GROUP BY date, hour, domain, page
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour, domain ORDER BY total_page_count DESC, page) AS rn
  FROM totals
), kept AS (
  SELECT CAST(date AS VARCHAR) || '_' || CAST(hour AS VARCHAR) AS report_name, page, domain, total_page_count
  FROM ranked WHERE rn <= 25
)
SELECT report_name,
       CAST(row_number() OVER (PARTITION BY report_name ORDER BY domain, total_page_count DESC, page) AS INTEGER)
         AS position,
       page, domain, total_page_count
FROM kept
