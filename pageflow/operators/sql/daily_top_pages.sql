-- The 25 most viewed pages of each domain per day over loaded hours.
WITH loaded AS (
  SELECT f.* FROM page_view_facts f SEMI JOIN file_ledger l ON f.date = l.date AND f.hour = l.hour
), totals AS (
  SELECT date, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count
  FROM loaded GROUP BY date, domain, page
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, domain ORDER BY total_page_count DESC, page) AS INTEGER)
    AS rank FROM totals
)
SELECT date, domain, page, total_page_count, rank FROM ranked WHERE rank <= 25
