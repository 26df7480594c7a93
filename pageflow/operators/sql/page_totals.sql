-- Views per page and domain within each hour.
SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count
FROM page_view_facts GROUP BY date, hour, domain, page
