-- Run requests that cannot run, with the first reason that applies.
WITH r AS (
  SELECT *, (start_date IS NULL)::INT + (end_date IS NULL)::INT + (start_hour IS NULL)::INT
            + (end_hour IS NULL)::INT AS nmiss
  FROM run_requests
), c AS (
  SELECT request_id,
    CASE WHEN nmiss BETWEEN 1 AND 3 THEN 'missing_bounds'
         WHEN (start_date IS NOT NULL AND NOT coalesce(regexp_full_match(start_date, '[0-9]{8}')
                 AND try_strptime(start_date, '%Y%m%d') IS NOT NULL, false))
           OR (end_date IS NOT NULL AND NOT coalesce(regexp_full_match(end_date, '[0-9]{8}')
                 AND try_strptime(end_date, '%Y%m%d') IS NOT NULL, false)) THEN 'bad_date'
         WHEN start_hour NOT BETWEEN 0 AND 23 OR end_hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END AS reason
  FROM r
)
SELECT request_id, reason FROM c WHERE reason IS NOT NULL
