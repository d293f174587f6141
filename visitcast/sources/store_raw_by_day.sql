-- Rows of both raw tables for each day, those without a day too.
SELECT 'tourism' AS "table", baseYmd AS day, count(*) AS rows FROM tourism GROUP BY baseYmd
UNION ALL
SELECT 'weather_info', CAST(tm AS DATE), count(*) FROM weather_info GROUP BY CAST(tm AS DATE)
