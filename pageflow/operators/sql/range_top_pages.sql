-- The 25 most viewed pages of each domain over the loaded hours of 2024-02-26 to 2024-03-05.
WITH loaded AS (
  SELECT f.* FROM page_view_facts f SEMI JOIN file_ledger l ON f.date = l.date AND f.hour = l.hour
  WHERE f.date * 100 + f.hour >= 2024022600 AND f.date * 100 + f.hour < 2024030500
), totals AS (
  SELECT domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count FROM loaded GROUP BY domain, page
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY total_page_count DESC, page) AS INTEGER) AS rank
  FROM totals
)
SELECT domain, page, total_page_count, rank FROM ranked WHERE rank <= 25
