-- Fact rows of the hours from 2024-02-27 20:00 up to 2024-02-28 14:00.
SELECT date, hour, domain, page, page_view_count FROM page_view_facts
WHERE CAST(date AS BIGINT) * 100 + hour >= 2024022720 AND CAST(date AS BIGINT) * 100 + hour < 2024022814
