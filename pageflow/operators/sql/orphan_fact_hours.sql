-- Hours holding fact rows but no ledger row.
SELECT date, hour, count(*) AS n_rows, CAST(sum(page_view_count) AS BIGINT) AS total_views
FROM page_view_facts f
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.date = f.date AND l.hour = f.hour)
GROUP BY date, hour
