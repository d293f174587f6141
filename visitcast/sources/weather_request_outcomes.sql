-- Outcome of every forecast call.
SELECT r.request_id, r.course_id, r.run_date, coalesce(n.items, 0) AS items,
       CASE WHEN r.http_status IS NULL OR r.http_status <> 200 THEN 'failed'
            WHEN coalesce(n.items, 0) = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM weather_requests r
LEFT JOIN (SELECT request_id, count(*) AS items FROM weather_items GROUP BY request_id) n
  USING (request_id)
