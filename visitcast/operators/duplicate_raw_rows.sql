-- Exact repeated rows of the raw visitor and weather tables.
WITH t AS (SELECT count(*) AS n FROM tourism GROUP BY signguCode, signguNm, daywkDivNm, touDivNm, touNum, baseYmd),
w AS (SELECT count(*) AS n FROM weather_info GROUP BY tm, thema, courseAreaId, spotName, spotAreaName, th3, ws, sky, rhm, pop)
SELECT 'tourism' AS "table", coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups FROM t
UNION ALL
SELECT 'weather_info', coalesce(sum(n), 0)::BIGINT, count(*), (coalesce(sum(n), 0) - count(*))::BIGINT,
       count(*) FILTER (WHERE n > 1) FROM w
