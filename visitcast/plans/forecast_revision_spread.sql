-- Disagreement between successive forecasts of one spot and hour.
WITH t AS (SELECT request_id, spotName, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
                  TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
           FROM weather_items),
c AS (SELECT request_id, spotName, tm, avg(th3) AS th3, avg(pop) AS pop FROM t GROUP BY 1, 2, 3),
j AS (SELECT c.*, r.run_date FROM c JOIN weather_requests r USING (request_id)
      WHERE r.http_status = 200 AND c.tm IS NOT NULL)
SELECT spotName, tm, count(DISTINCT run_date) AS run_days, count(*) AS calls,
       max(th3) - min(th3) AS th3_range, stddev_pop(th3) AS th3_sd,
       CAST(max(pop) - min(pop) AS DOUBLE) AS pop_range, stddev_pop(pop) AS pop_sd
FROM j GROUP BY spotName, tm HAVING count(DISTINCT run_date) >= 2
