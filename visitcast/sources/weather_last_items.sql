-- Last item by position of every successful call, typed.
WITH last AS (
  SELECT * FROM weather_items
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY item_no DESC) = 1)
SELECT r.request_id, r.run_date,
       try_strptime(l.tm, '%Y-%m-%d %H:%M') AS tm,
       l.thema, l.courseAreaId, l.spotName, l.spotAreaName,
       TRY_CAST(NULLIF(l.th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(l.ws, '') AS DOUBLE) AS ws,
       TRY_CAST(NULLIF(l.sky, '') AS INTEGER) AS sky, TRY_CAST(NULLIF(l.rhm, '') AS INTEGER) AS rhm,
       TRY_CAST(NULLIF(l.pop, '') AS INTEGER) AS pop
FROM weather_requests r JOIN last l USING (request_id)
WHERE r.http_status = 200
