-- The fact: reading x dimension row x same-day visitor row of the district.
WITH dim AS (
  SELECT s.spot_name AS spotName, g.sido_name AS cityNm, g.signgu_name AS signguNm
  FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
  LEFT JOIN korea_dept k ON k.area_name = g.sido_name),
v AS (
  SELECT g.sido_name AS cityNm, g.signgu_name AS signguNm, t.*
  FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)
  WHERE t.baseYmd IS NOT NULL)
SELECT v.baseYmd, CAST(hour(w.tm) AS INTEGER) AS tm_hour, w.spotName,
       w.th3, w.ws, w.sky, w.rhm, w.pop, v.daywkDivNm, v.touNum, v.touDivNm
FROM weather_info w
JOIN dim d ON d.spotName = w.spotName
JOIN v ON v.cityNm = d.cityNm AND v.signguNm = d.signguNm
      AND v.baseYmd = CAST(w.tm AS DATE)
