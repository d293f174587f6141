-- Spot dimension: every catalogue stop with district and province.
SELECT s.spot_name AS spotName, s.theme_name AS thema,
       g.signgu_code AS signguCode, g.sido_name AS cityNm,
       g.signgu_name AS signguNm, k.area_code AS deptId
FROM tourist_spot s
LEFT JOIN signgu g ON g.signgu_code = s.signgu_code
LEFT JOIN korea_dept k ON k.area_name = g.sido_name
