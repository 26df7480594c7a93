-- Landed, loaded, fact rows and report for every hour of 2024-02-26 to 2024-03-05.
WITH hours AS (
  SELECT CAST(ts AS TIMESTAMP) AS hour_start, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM generate_series(TIMESTAMP '2024-02-26 00:00:00', TIMESTAMP '2024-03-04 23:00:00', INTERVAL 1 HOUR) g(ts)
), named AS (
  SELECT *, 'pageviews-' || CAST(date AS VARCHAR) || '-' || lpad(CAST(hour AS VARCHAR), 2, '0') || '0000.gz' AS f,
         CAST(date AS VARCHAR) || '_' || CAST(hour AS VARCHAR) AS r
  FROM hours
), facts AS (SELECT date, hour, count(*) AS n FROM page_view_facts GROUP BY date, hour)
SELECT n.hour_start,
       EXISTS (SELECT 1 FROM folder_listing WHERE path = 'landing/' || n.f) AS landed,
       EXISTS (SELECT 1 FROM file_ledger WHERE file_name = n.f) AS in_ledger,
       coalesce(facts.n, 0)::BIGINT AS fact_rows,
       EXISTS (SELECT 1 FROM folder_listing WHERE path = 'reports/' || n.r || '.csv') AS reported
FROM named n LEFT JOIN facts ON facts.date = n.date AND facts.hour = n.hour
