-- Every forecast item typed; blank or non-numeric text becomes NULL.
SELECT request_id, course_id, item_no,
       try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
       thema, courseAreaId, spotName, spotAreaName,
       TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3, TRY_CAST(NULLIF(ws, '') AS DOUBLE) AS ws,
       TRY_CAST(NULLIF(sky, '') AS INTEGER) AS sky, TRY_CAST(NULLIF(rhm, '') AS INTEGER) AS rhm,
       TRY_CAST(NULLIF(pop, '') AS INTEGER) AS pop
FROM weather_items
