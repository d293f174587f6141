-- Distinct weather rows.
SELECT DISTINCT * FROM weather_info
