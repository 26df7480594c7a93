-- A streak begins where the page was no top page an hour before.
WITH top AS (
  SELECT domain, page, strptime(CAST(date AS VARCHAR), '%Y%m%d') + hour * INTERVAL 1 HOUR AS ts, total
  FROM (SELECT date, hour, domain, page, sum(page_view_count) AS total,
               row_number() OVER (PARTITION BY date, hour, domain ORDER BY sum(page_view_count) DESC, page) AS rank
        FROM page_view_facts SEMI JOIN file_ledger USING (date, hour)
        WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL AND hour BETWEEN 0 AND 23
        GROUP BY date, hour, domain, page)
  WHERE rank <= 25
), begun AS (
  SELECT *, coalesce(lag(ts) OVER w <> ts - INTERVAL 1 HOUR, true) AS begins FROM top
  WINDOW w AS (PARTITION BY domain, page ORDER BY ts)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY domain, page ORDER BY ts) AS streak FROM begun
)
SELECT domain, page, min(ts) AS first_hour, max(ts) AS last_hour, count(*) AS n_hours,
       CAST(sum(total) AS BIGINT) AS total_page_count
FROM numbered GROUP BY domain, page, streak
