-- Hourly views of en/Main_Page over every ledger hour, zeros included.
WITH hours AS (SELECT DISTINCT date, hour FROM file_ledger)
SELECT h.date, h.hour, coalesce((SELECT sum(f.page_view_count) FROM page_view_facts f
   WHERE f.date = h.date AND f.hour = h.hour AND f.domain = 'en' AND f.page = 'Main_Page'), 0)::BIGINT AS views
FROM hours h
