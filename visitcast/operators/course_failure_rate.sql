-- Forecast API reliability per course.
WITH n AS (SELECT request_id, count(*) AS items FROM weather_items GROUP BY 1),
o AS (
  SELECT r.*, CASE WHEN r.http_status IS NULL OR r.http_status <> 200 THEN 'failed'
                   WHEN coalesce(n.items, 0) = 0 THEN 'empty' ELSE 'ok' END AS outcome
  FROM weather_requests r LEFT JOIN n USING (request_id))
SELECT course_id, count(*) AS calls, count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'empty') AS empty,
       count(*) FILTER (WHERE outcome = 'failed') / count(*) AS failure_rate,
       count(*) FILTER (WHERE CAST(fetched_at AS DATE) - run_date >= 2) AS late
FROM o GROUP BY course_id
