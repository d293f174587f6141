-- Outdoor stops of a course that the newest forecast of a day calls wet.
WITH t AS (SELECT request_id, spotName, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm, TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
           FROM weather_items),
c AS (SELECT course_id, run_date, arg_max(request_id, (fetched_at, request_id)) AS request_id
      FROM weather_requests WHERE http_status = 200 AND request_id IN (SELECT request_id FROM t) GROUP BY 1, 2),
d AS (SELECT DISTINCT c.course_id, c.run_date, c.request_id, CAST(t.tm AS DATE) AS day FROM c JOIN t USING (request_id) WHERE t.tm IS NOT NULL),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY course_id, day ORDER BY run_date DESC NULLS LAST) = 1),
stop AS (
  SELECT n.course_id, n.day, n.request_id, s.course_id IS NOT NULL AS is_stop,
         (SELECT max(t.pop) FROM t WHERE t.request_id = n.request_id AND CAST(t.tm AS DATE) = n.day AND t.spotName = s.spot_name) AS pop
  FROM n LEFT JOIN tourist_spot s ON s.course_id = n.course_id AND s.indoor_class = '실외')
SELECT course_id, day, request_id, count(*) FILTER (WHERE is_stop) AS outdoor_stops,
       count(*) FILTER (WHERE pop >= 60) AS wet_stops, count(*) FILTER (WHERE is_stop AND pop IS NULL) AS unknown_stops, max(pop) AS pop_max
FROM stop GROUP BY 1, 2, 3
