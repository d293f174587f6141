-- Verdict per visitor fetch from its pages in page order.
WITH pv AS (
  SELECT fetch_id, start_ymd, page_no, http_status, fetched_at,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM visitor_pages),
p AS (
  SELECT fetch_id, start_ymd, page_no,
         CASE WHEN http_status <> 200 OR body IS NULL
                   OR json_extract(body, '$.response.body.items') IS NULL THEN 'error'
              WHEN json_type(json_extract(body, '$.response.body.items')) = 'VARCHAR'
                   AND json_extract_string(body, '$.response.body.items') = '' THEN 'empty'
              WHEN json_type(json_extract(body, '$.response.body.items.item')) <> 'ARRAY' THEN 'error'
              WHEN json_array_length(json_extract(body, '$.response.body.items.item')) = 0 THEN 'empty'
              ELSE 'items' END AS kind,
         body
  FROM pv),
q AS (
  SELECT *, min(CASE WHEN kind = 'empty' THEN page_no END) OVER (PARTITION BY fetch_id) AS first_empty,
         CASE WHEN kind = 'items' THEN json_array_length(json_extract(body, '$.response.body.items.item')) ELSE 0 END AS n_items,
         CASE WHEN kind = 'items' THEN (
           SELECT count(*) FROM (SELECT unnest(json_extract(body, '$.response.body.items.item[*]')) AS it)
           WHERE TRY_CAST(json_extract_string(it, '$.touNum') AS DOUBLE) IS NULL) ELSE 0 END AS n_bad
  FROM p),
f AS (
  SELECT fetch_id, any_value(start_ymd) AS start_ymd, count(*) AS pages,
         max(CASE WHEN page_no = 1 AND kind = 'empty' THEN 1 ELSE 0 END) AS p1_empty,
         max(CASE WHEN (first_empty IS NULL OR page_no < first_empty) AND kind = 'error' THEN 1 ELSE 0 END) AS has_error,
         sum(CASE WHEN first_empty IS NULL OR page_no < first_empty THEN n_bad ELSE 0 END) AS bad,
         sum(CASE WHEN first_empty IS NULL OR page_no < first_empty THEN n_items ELSE 0 END) AS n_items,
         max(first_empty) AS first_empty
  FROM q GROUP BY fetch_id),
v AS (
  SELECT *, CASE WHEN p1_empty = 1 THEN 'no_data'
                 WHEN has_error = 1 OR bad > 0 THEN 'failed'
                 WHEN first_empty IS NULL THEN 'unterminated'
                 ELSE 'ok' END AS verdict
  FROM f)
SELECT fetch_id, start_ymd, pages,
       CAST(CASE WHEN verdict = 'ok' OR (verdict = 'failed' AND has_error = 0) THEN n_items ELSE 0 END AS BIGINT) AS items,
       verdict
FROM v
