-- Fact rows left after blocking two more titles everywhere.
SELECT date, hour, domain, page, page_view_count FROM page_view_facts
WHERE page NOT IN ('Main_Page', '-') AND page NOT IN (SELECT page FROM blocklist)
