-- Parsed deliveries for days the visitor table already holds.
WITH parsed AS (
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
  FROM f),
ok AS (SELECT fetch_id FROM v WHERE verdict = 'ok'),
it AS (
  SELECT q.fetch_id, q.start_ymd,
         (SELECT min(fetched_at) FROM visitor_pages x WHERE x.fetch_id = q.fetch_id AND x.page_no = 1) AS p1,
         unnest(json_extract(q.body, '$.response.body.items.item[*]')) AS j
  FROM q JOIN ok USING (fetch_id)
  WHERE q.kind = 'items' AND (q.first_empty IS NULL OR q.page_no < q.first_empty)),
typed AS (
  SELECT fetch_id, start_ymd, p1,
         json_extract_string(j, '$.signguCode') || '00000' AS signguCode,
         json_extract_string(j, '$.signguNm') AS signguNm,
         json_extract_string(j, '$.daywkDivNm') AS daywkDivNm,
         json_extract_string(j, '$.touDivNm') AS touDivNm,
         CAST(trunc(TRY_CAST(json_extract_string(j, '$.touNum') AS DOUBLE)) AS DOUBLE) AS touNum,
         TRY_CAST(try_strptime(json_extract_string(j, '$.baseYmd'), '%Y%m%d') AS DATE) AS baseYmd
  FROM it),
ranked AS (
  SELECT *, max(struct_pack(a := p1, b := fetch_id)) OVER (PARTITION BY start_ymd, signguCode, touDivNm) AS best
  FROM typed)
SELECT fetch_id, signguCode, signguNm, daywkDivNm, touDivNm, touNum, baseYmd
FROM ranked WHERE best = struct_pack(a := p1, b := fetch_id)

), hits AS (
  SELECT p.*, EXISTS (SELECT 1 FROM tourism t WHERE t.baseYmd = p.baseYmd AND t.signguCode = p.signguCode
                      AND t.touDivNm = p.touDivNm AND t.touNum = p.touNum) AS seen
  FROM parsed p WHERE p.baseYmd IN (SELECT baseYmd FROM tourism WHERE baseYmd IS NOT NULL))
SELECT h.fetch_id, h.baseYmd, count(*) AS rows, any_value(m.fetched_at) AS fetched_at,
       CAST(any_value(CAST(m.fetched_at AS DATE)) - h.baseYmd AS INTEGER) AS days_late,
       count(*) FILTER (WHERE NOT h.seen) AS changed
FROM hits h JOIN (SELECT fetch_id, max(fetched_at) AS fetched_at FROM visitor_pages GROUP BY 1) m USING (fetch_id)
GROUP BY h.fetch_id, h.baseYmd
