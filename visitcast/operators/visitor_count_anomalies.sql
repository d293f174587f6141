-- Visitor counts more than three deviations from their district and class mean.
WITH v AS (
  SELECT g.signgu_code AS signguCode, t.touDivNm, t.baseYmd, t.touNum
  FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)
  WHERE t.touNum IS NOT NULL),
s AS (SELECT signguCode, touDivNm, avg(touNum) AS m, stddev_pop(touNum) AS sd FROM v GROUP BY 1, 2)
SELECT v.signguCode, v.touDivNm, v.baseYmd, v.touNum, (v.touNum - s.m) / s.sd AS z
FROM v JOIN s ON s.signguCode = v.signguCode AND s.touDivNm IS NOT DISTINCT FROM v.touDivNm
WHERE s.sd > 0 AND abs((v.touNum - s.m) / s.sd) > 3
