-- Views, rows and distinct pages per domain and loaded hour.
SELECT f.date, f.hour, f.domain, CAST(sum(f.page_view_count) AS BIGINT) AS total_views,
       count(*) AS n_rows, count(DISTINCT f.page) AS n_pages
FROM page_view_facts f SEMI JOIN file_ledger l ON f.date = l.date AND f.hour = l.hour
GROUP BY f.date, f.hour, f.domain
