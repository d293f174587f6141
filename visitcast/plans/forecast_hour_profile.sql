-- Weather by hour of day per area over all typed items.
WITH t AS (SELECT courseAreaId, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
                  TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(rhm, '') AS INTEGER) AS rhm,
                  TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
           FROM weather_items)
SELECT courseAreaId, CAST(hour(tm) AS INTEGER) AS hour, avg(th3) AS th3_mean, avg(rhm) AS rhm_mean,
       avg(pop) AS pop_mean, count(*) AS items
FROM t GROUP BY 1, 2
