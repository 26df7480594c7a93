-- The 25 most viewed pages of each domain in each hour.
WITH totals AS (
  SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count
  FROM page_view_facts GROUP BY date, hour, domain, page
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, hour, domain
                                    ORDER BY total_page_count DESC, page) AS INTEGER) AS rank
  FROM totals
)
SELECT date, hour, domain, page, total_page_count, rank FROM ranked WHERE rank <= 25
