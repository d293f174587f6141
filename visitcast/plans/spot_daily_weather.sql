-- Daily forecast summary per spot over all typed items.
WITH t AS (SELECT spotName, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
                  TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
           FROM weather_items)
SELECT spotName, CAST(tm AS DATE) AS day, min(th3) AS th3_min, max(th3) AS th3_max,
       avg(th3) AS th3_mean, max(pop) AS pop_max, count(*) AS items
FROM t GROUP BY 1, 2
