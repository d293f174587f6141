-- Visitors and temperature per spot theme and season over fact x dimension.
WITH dim AS (
  SELECT s.spot_name AS spotName, s.theme_name AS thema, g.sido_name AS cityNm, g.signgu_name AS signguNm
  FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
  LEFT JOIN korea_dept k ON k.area_name = g.sido_name),
v AS (
  SELECT g.sido_name AS cityNm, g.signgu_name AS signguNm, t.*
  FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)
  WHERE t.baseYmd IS NOT NULL),
fact AS (
  SELECT v.baseYmd, w.spotName, w.th3, v.touNum
  FROM weather_info w
  JOIN dim d ON d.spotName = w.spotName
  JOIN v ON v.cityNm = d.cityNm AND v.signguNm = d.signguNm AND v.baseYmd = CAST(w.tm AS DATE))
SELECT d.thema,
       CASE WHEN month(f.baseYmd) IN (3, 4, 5) THEN 'SPRING' WHEN month(f.baseYmd) IN (6, 7, 8) THEN 'SUMMER'
            WHEN month(f.baseYmd) IN (9, 10, 11) THEN 'FALL' ELSE 'WINTER' END AS season,
       avg(f.touNum) AS visitors, avg(f.th3) AS th3, count(*) AS rows
FROM fact f JOIN dim d ON d.spotName = f.spotName GROUP BY 1, 2
