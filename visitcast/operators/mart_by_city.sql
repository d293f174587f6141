-- Flagship mart over the fact joined again to the dimension.
WITH dim AS (
  SELECT s.spot_name AS spotName, g.signgu_code AS signguCode,
         g.sido_name AS cityNm, g.signgu_name AS signguNm, k.area_code AS deptId
  FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
  LEFT JOIN korea_dept k ON k.area_name = g.sido_name),
v AS (
  SELECT g.sido_name AS cityNm, g.signgu_name AS signguNm, t.*
  FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)
  WHERE t.baseYmd IS NOT NULL),
fact AS (
  SELECT v.baseYmd, CAST(hour(w.tm) AS INTEGER) AS tm_hour, w.spotName,
         w.th3, w.ws, w.sky, w.rhm, w.pop, v.daywkDivNm, v.touNum, v.touDivNm
  FROM weather_info w
  JOIN dim d ON d.spotName = w.spotName
  JOIN v ON v.cityNm = d.cityNm AND v.signguNm = d.signguNm
        AND v.baseYmd = CAST(w.tm AS DATE))
SELECT d.signguCode, d.cityNm, d.signguNm, f.baseYmd,
       CASE WHEN month(f.baseYmd) IN (3, 4, 5) THEN 'SPRING'
            WHEN month(f.baseYmd) IN (6, 7, 8) THEN 'SUMMER'
            WHEN month(f.baseYmd) IN (9, 10, 11) THEN 'FALL'
            ELSE 'WINTER' END AS season,
       f.tm_hour, f.touDivNm, f.daywkDivNm, d.deptId,
       avg(f.touNum) AS touNum,
       round(avg(f.th3), 0) + 0.0 AS th3, round(avg(f.ws), 0) + 0.0 AS ws,
       round(avg(f.sky), 0) + 0.0 AS sky, round(avg(f.rhm), 0) + 0.0 AS rhm,
       round(avg(f.pop), 0) + 0.0 AS pop
FROM fact f LEFT JOIN dim d ON d.spotName = f.spotName
GROUP BY ALL
