-- Catalogue rows with problems, one row per problem.
WITH t AS (
  SELECT s.*, count(*) OVER (PARTITION BY course_id, course_order) AS n,
         s.signgu_code IN (SELECT signgu_code FROM signgu) AS known
  FROM tourist_spot s)
SELECT course_id, course_order AS stop, spot_id, signgu_code AS code, 'null_code' AS problem FROM t WHERE signgu_code IS NULL
UNION ALL SELECT course_id, course_order, spot_id, signgu_code, 'unknown_code' FROM t WHERE signgu_code IS NOT NULL AND NOT known
UNION ALL SELECT course_id, course_order, spot_id, signgu_code, 'duplicate_stop' FROM t WHERE n > 1
UNION ALL SELECT course_id, course_order, spot_id, signgu_code, 'missing_coordinates' FROM t WHERE longitude IS NULL OR latitude IS NULL
