-- Ambiguous district names.
WITH pairs AS (SELECT sido_name, signgu_name, count(DISTINCT signgu_code) AS n FROM signgu GROUP BY 1, 2)
SELECT s.signgu_name AS signguNm, count(DISTINCT s.signgu_code) AS codes,
       count(DISTINCT s.sido_name) AS provinces,
       (SELECT count(*) FROM pairs p WHERE p.signgu_name = s.signgu_name AND p.n >= 2) AS multi_code_pairs
FROM signgu s GROUP BY s.signgu_name
HAVING count(DISTINCT s.signgu_code) > 1 OR count(DISTINCT s.sido_name) > 1
