-- Distinct visitor rows.
SELECT DISTINCT * FROM tourism
