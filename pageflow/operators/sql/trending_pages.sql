-- Per domain and loaded hour, the ten pages whose views rose most against a day earlier.
WITH loaded AS (
  SELECT f.* FROM page_view_facts f SEMI JOIN file_ledger l ON f.date = l.date AND f.hour = l.hour
), totals AS (
  SELECT date, hour, domain, page, sum(page_view_count)::BIGINT AS total FROM loaded GROUP BY ALL
), hours AS (
  SELECT DISTINCT date, hour, strptime(CAST(date AS VARCHAR), '%Y%m%d') AS day FROM file_ledger
), comparable AS (
  SELECT h.date, h.hour, CAST(strftime(h.day - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS prev_date
  FROM hours h
  WHERE EXISTS (SELECT 1 FROM hours p WHERE p.hour = h.hour AND p.day = h.day - INTERVAL 1 DAY)
), grown AS (
  SELECT c.date, c.hour, t.domain, t.page, t.total AS total_page_count,
         coalesce(p.total, 0)::BIGINT AS previous_total, (t.total - coalesce(p.total, 0))::BIGINT AS growth
  FROM comparable c JOIN totals t ON t.date = c.date AND t.hour = c.hour
  LEFT JOIN totals p ON p.date = c.prev_date AND p.hour = c.hour AND p.domain = t.domain AND p.page = t.page
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, hour, domain ORDER BY growth DESC, page) AS INTEGER) AS rank
  FROM grown WHERE growth > 0
)
SELECT date, hour, domain, page, total_page_count, previous_total, growth, rank FROM ranked WHERE rank <= 10
