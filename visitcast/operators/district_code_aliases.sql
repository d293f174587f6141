-- Every code of each district name pair.
SELECT sido_name AS cityNm, signgu_name AS signguNm,
       list_sort(list_distinct(list(signgu_code))) AS codes,
       count(DISTINCT signgu_code) AS n_codes
FROM signgu GROUP BY 1, 2
