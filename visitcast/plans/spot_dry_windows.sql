-- Runs of dry hours: a window starts at a dry hour with no dry hour right before it.
WITH t AS (SELECT request_id, spotName, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
                  TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
           FROM weather_items),
c AS (SELECT course_id, run_date, arg_max(request_id, (fetched_at, request_id)) AS request_id
      FROM weather_requests WHERE http_status = 200 AND request_id IN (SELECT request_id FROM t) GROUP BY 1, 2),
h AS (SELECT c.course_id, c.run_date, t.spotName, t.tm, avg(t.th3) AS th3 FROM c JOIN t USING (request_id)
      WHERE t.tm IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING max(t.pop) < 60),
f AS (SELECT *, lag(tm) OVER (PARTITION BY course_id, run_date, spotName, minute(tm) ORDER BY tm) IS DISTINCT FROM tm - INTERVAL 1 HOUR AS starts FROM h),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY course_id, run_date, spotName, minute(tm) ORDER BY tm) AS nr FROM f)
SELECT course_id, run_date, spotName, min(tm) AS start_tm, max(tm) AS end_tm, count(*) AS hours, avg(th3) AS th3_mean
FROM g GROUP BY course_id, run_date, spotName, minute(tm), nr
