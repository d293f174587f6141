-- Calls whose items are not in time order by position.
WITH t AS (SELECT request_id, item_no, try_strptime(tm, '%Y-%m-%d %H:%M') AS tm FROM weather_items),
f AS (SELECT *, max(tm) OVER (PARTITION BY request_id ORDER BY item_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM t)
SELECT request_id, count(*) AS items, arg_max(tm, item_no) AS last_tm, max(tm) AS max_tm
FROM f GROUP BY request_id HAVING bool_or(coalesce(tm < prev_max, false))
