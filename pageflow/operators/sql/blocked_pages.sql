-- Distinct blocked pages with their number of entries.
SELECT page, count(*) AS n_entries FROM blocklist GROUP BY page
