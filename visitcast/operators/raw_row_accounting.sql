-- Every raw row with the first reason that keeps it out of the fact.
WITH dim AS (SELECT DISTINCT s.spot_name AS spotName, g.sido_name AS cityNm, g.signgu_name AS signguNm
             FROM tourist_spot s LEFT JOIN signgu g ON g.signgu_code = s.signgu_code),
v AS (SELECT DISTINCT t.baseYmd AS day, g.sido_name AS cityNm, g.signgu_name AS signguNm
      FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)),
w AS (SELECT DISTINCT CAST(i.tm AS DATE) AS day, d.cityNm, d.signguNm FROM weather_info i JOIN dim d USING (spotName)),
code AS (SELECT DISTINCT baseYmd AS day, substr(signguCode, 1, 5) AS code FROM tourism),
code_found AS (
  SELECT c.day, c.code, bool_or(g.signgu_code IS NOT NULL) AS known, bool_or(d.spotName IS NOT NULL) AS spot, bool_or(w.day IS NOT NULL) AS weather
  FROM code c LEFT JOIN signgu g ON g.signgu_code = c.code
  LEFT JOIN dim d ON d.cityNm = g.sido_name AND d.signguNm = g.signgu_name
  LEFT JOIN w ON w.day = c.day AND w.cityNm = g.sido_name AND w.signguNm = g.signgu_name GROUP BY 1, 2),
name AS (SELECT DISTINCT CAST(tm AS DATE) AS day, spotName FROM weather_info),
name_found AS (
  SELECT n.day, n.spotName, bool_or(d.spotName IS NOT NULL) AS known, bool_or(d.cityNm IS NOT NULL AND d.signguNm IS NOT NULL) AS placed,
         bool_or(v.day IS NOT NULL) AS visitors
  FROM name n LEFT JOIN dim d ON d.spotName = n.spotName
  LEFT JOIN v ON v.day = n.day AND v.cityNm = d.cityNm AND v.signguNm = d.signguNm GROUP BY 1, 2)
SELECT 'visitors' AS feed, t.baseYmd AS day,
       CASE WHEN t.baseYmd IS NULL THEN 'no_day' WHEN NOT f.known THEN 'unknown_code' WHEN NOT f.spot THEN 'no_spot'
            WHEN NOT f.weather THEN 'no_weather' ELSE 'used' END AS reason, count(*) AS rows, sum(t.touNum) AS visitors
FROM tourism t JOIN code_found f ON f.day IS NOT DISTINCT FROM t.baseYmd AND f.code IS NOT DISTINCT FROM substr(t.signguCode, 1, 5)
GROUP BY ALL
UNION ALL
SELECT 'weather', CAST(i.tm AS DATE),
       CASE WHEN NOT f.known THEN 'unknown_spot' WHEN NOT f.placed THEN 'no_district' WHEN NOT f.visitors THEN 'no_visitors' ELSE 'used' END,
       count(*), NULL
FROM weather_info i JOIN name_found f ON f.day IS NOT DISTINCT FROM CAST(i.tm AS DATE) AND f.spotName IS NOT DISTINCT FROM i.spotName
GROUP BY ALL
