-- Report rows on which the per-domain ranking and the last-domains slice disagree.
WITH totals AS (
  SELECT date, hour, domain, page, CAST(sum(page_view_count) AS BIGINT) AS total_page_count
  FROM page_view_facts GROUP BY date, hour, domain, page
), documented AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, hour, domain
                                              ORDER BY total_page_count DESC, page) AS rn FROM totals)
  WHERE rn <= 25
), coded AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY domain DESC, page) AS rn
                 FROM totals)
  WHERE rn <= 25
)
SELECT d.date, d.hour, d.domain, d.page, d.total_page_count, 'documented_only' AS side
FROM documented d ANTI JOIN coded c USING (date, hour, domain, page)
UNION ALL
SELECT c.date, c.hour, c.domain, c.page, c.total_page_count, 'coded_only' AS side
FROM coded c ANTI JOIN documented d USING (date, hour, domain, page)
