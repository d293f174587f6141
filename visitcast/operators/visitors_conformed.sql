-- Visitor rows conformed to the district lookup.
SELECT g.signgu_code AS signguCode, g.sido_name AS cityNm,
       g.signgu_name AS signguNm, t.baseYmd, t.daywkDivNm, t.touDivNm, t.touNum
FROM tourism t JOIN signgu g ON g.signgu_code = substr(t.signguCode, 1, 5)
