-- Latest successful call with items per course and run day, summarised.
WITH t AS (SELECT request_id, spotName, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
                  TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
           FROM weather_items),
n AS (SELECT request_id, count(*) AS n FROM t GROUP BY 1),
c AS (SELECT course_id, run_date, arg_max(request_id, (fetched_at, request_id)) AS request_id
      FROM weather_requests JOIN n USING (request_id) WHERE http_status = 200 GROUP BY 1, 2)
SELECT c.course_id, c.run_date, c.request_id, count(DISTINCT t.spotName) AS spots,
       count(DISTINCT t.tm) AS times, avg(t.th3) AS th3_mean, max(t.pop) AS pop_max, count(*) AS items
FROM c JOIN t USING (request_id) GROUP BY 1, 2, 3
