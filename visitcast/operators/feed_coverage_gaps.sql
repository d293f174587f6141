-- Days covered by only one of the two feeds.
WITH v AS (SELECT baseYmd AS day, count(*) AS rows FROM tourism WHERE baseYmd IS NOT NULL GROUP BY 1),
w AS (SELECT CAST(tm AS DATE) AS day, count(*) AS rows FROM weather_info WHERE tm IS NOT NULL GROUP BY 1)
SELECT day, 'visitors_only' AS feed, rows FROM v WHERE day NOT IN (SELECT day FROM w)
UNION ALL
SELECT day, 'weather_only', rows FROM w WHERE day NOT IN (SELECT day FROM v)
