-- Spot names with several dimension rows.
WITH dim AS (
  SELECT s.spot_name AS spotName, g.sido_name AS cityNm, g.signgu_name AS signguNm
  FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
  LEFT JOIN korea_dept k ON k.area_name = g.sido_name)
SELECT spotName, count(*) AS dim_rows,
       count(DISTINCT CASE WHEN cityNm IS NOT NULL AND signguNm IS NOT NULL THEN (cityNm, signguNm) END) AS districts,
       count(*) * count(*) AS weight
FROM dim GROUP BY spotName HAVING count(*) > 1
