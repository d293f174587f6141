-- Every weather reading placed in the district(s) of its spot.
WITH dim AS (
  SELECT s.spot_name AS spotName, g.signgu_code AS signguCode,
         g.sido_name AS cityNm, g.signgu_name AS signguNm
  FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
  LEFT JOIN korea_dept k ON k.area_name = g.sido_name)
SELECT w.spotName, w.tm, w.th3, w.ws, w.sky, w.rhm, w.pop,
       d.signguCode, d.cityNm, d.signguNm
FROM weather_info w LEFT JOIN dim d ON d.spotName = w.spotName
