-- Missing temperatures interpolated in time within one call and spot.
WITH t AS (SELECT request_id, item_no, spotName, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm,
                  TRY_CAST(NULLIF(th3, '') AS DOUBLE) AS th3 FROM weather_items),
p AS (SELECT request_id, spotName, tm, avg(th3) AS v, epoch(tm) AS e FROM t WHERE tm IS NOT NULL GROUP BY 1, 2, 3),
q AS (
  SELECT p.*,
    (SELECT arg_max(struct_pack(e := x.e, v := x.v), x.e) FROM p x WHERE x.request_id = p.request_id
       AND x.spotName = p.spotName AND x.e < p.e AND x.v IS NOT NULL) AS lo,
    (SELECT arg_min(struct_pack(e := x.e, v := x.v), x.e) FROM p x WHERE x.request_id = p.request_id
       AND x.spotName = p.spotName AND x.e > p.e AND x.v IS NOT NULL) AS hi
  FROM p),
f AS (
  SELECT request_id, spotName, tm,
    CASE WHEN v IS NOT NULL THEN v
         WHEN lo IS NOT NULL AND hi IS NOT NULL THEN lo.v + (hi.v - lo.v) * (e - lo.e) / (hi.e - lo.e)
         ELSE coalesce(lo.v, hi.v) END AS est
  FROM q)
SELECT t.request_id, t.item_no, t.spotName, t.tm, coalesce(t.th3, f.est) AS th3_filled,
       t.th3 IS NULL AND coalesce(t.th3, f.est) IS NOT NULL AS filled
FROM t LEFT JOIN f ON f.request_id = t.request_id AND f.spotName = t.spotName AND f.tm = t.tm
