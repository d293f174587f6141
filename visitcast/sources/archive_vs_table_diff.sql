-- Rows whose count in the clean archive lines differs from the visitor table.
WITH a AS (
WITH l AS (
  SELECT file_name, line_no, line FROM archive_lines WHERE line_no <> 1 AND trim(line) <> ''),
f AS (
  SELECT file_name, line_no,
         len(string_split(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',')) AS n,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                     WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                     ELSE x END) AS v
  FROM l),
t AS (
  SELECT file_name, line_no, n, v[1] AS c1, v[2] AS c2, v[3] AS c3, v[4] AS c4, v[5] AS c5, v[6] AS c6,
         CASE WHEN regexp_full_match(v[6], '[0-9]{8}') THEN CAST(try_strptime(v[6], '%Y%m%d') AS DATE) END AS d,
         TRY_CAST(v[5] AS DOUBLE) AS x
  FROM f),
s AS (
  SELECT *, CASE WHEN n > 6 THEN 'extra_field'
                 WHEN c6 IS NOT NULL AND d IS NULL THEN 'bad_date'
                 WHEN c5 IS NOT NULL AND x IS NULL THEN 'bad_count'
                 ELSE 'ok' END AS status
  FROM t)
SELECT file_name, line_no,
       CASE WHEN status = 'ok' THEN c1 END AS signguCode, CASE WHEN status = 'ok' THEN c2 END AS signguNm,
       CASE WHEN status = 'ok' THEN c3 END AS daywkDivNm, CASE WHEN status = 'ok' THEN c4 END AS touDivNm,
       CASE WHEN status = 'ok' THEN x END AS touNum, CASE WHEN status = 'ok' THEN d END AS baseYmd,
       status
FROM s

), ok AS (SELECT signguCode, signguNm, daywkDivNm, touDivNm, touNum, baseYmd FROM a WHERE status = 'ok'),
u AS (SELECT *, 1 AS ca, 0 AS ct FROM ok UNION ALL
       SELECT signguCode, signguNm, daywkDivNm, touDivNm, touNum, baseYmd, 0, 1 FROM tourism)
SELECT signguCode, signguNm, daywkDivNm, touDivNm, touNum, baseYmd,
       sum(ca)::BIGINT AS archive_count, sum(ct)::BIGINT AS table_count
FROM u GROUP BY signguCode, signguNm, daywkDivNm, touDivNm, touNum, baseYmd
HAVING sum(ca) <> sum(ct)
