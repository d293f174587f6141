-- Fact rows per day against the weather and visitor rows that produced them.
WITH dim AS (
  SELECT s.spot_name AS spotName, g.sido_name AS cityNm, g.signgu_name AS signguNm
  FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
  LEFT JOIN korea_dept k ON k.area_name = g.sido_name),
v AS (
  SELECT g.sido_name AS cityNm, g.signgu_name AS signguNm, t.*
  FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)),
fact AS (
  SELECT v.baseYmd FROM weather_info w
  JOIN dim d ON d.spotName = w.spotName
  JOIN v ON v.cityNm = d.cityNm AND v.signguNm = d.signguNm AND v.baseYmd = CAST(w.tm AS DATE)),
f AS (SELECT baseYmd, count(*) AS fact_rows FROM fact GROUP BY 1),
w AS (SELECT CAST(tm AS DATE) AS baseYmd, count(*) AS weather_rows FROM weather_info GROUP BY 1),
vv AS (SELECT baseYmd, count(*) AS visitor_rows FROM v GROUP BY 1)
SELECT f.baseYmd, coalesce(w.weather_rows, 0) AS weather_rows, coalesce(vv.visitor_rows, 0) AS visitor_rows,
       f.fact_rows, f.fact_rows / w.weather_rows AS fanout
FROM f LEFT JOIN w USING (baseYmd) LEFT JOIN vv USING (baseYmd)
