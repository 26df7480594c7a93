-- Per hour, the first 25 totals by domain descending, then page ascending.
WITH totals AS (
  SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count
  FROM page_view_facts GROUP BY date, hour, domain, page
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY domain DESC, page) AS rn FROM totals
)
SELECT date, hour, page, domain, total_page_count FROM ranked WHERE rn <= 25
