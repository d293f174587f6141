-- Visitor district codes unknown to the district lookup.
SELECT substr(signguCode, 1, 5) AS code5, count(*) AS rows, sum(touNum) AS visitors,
       min(baseYmd) AS first_day, max(baseYmd) AS last_day
FROM tourism
WHERE substr(signguCode, 1, 5) NOT IN (SELECT signgu_code FROM signgu)
GROUP BY 1
