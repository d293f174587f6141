-- Weather spot names without an exact catalogue match.
SELECT w.spotName, count(*) AS rows, min(w.tm) AS first_tm, max(w.tm) AS last_tm,
       nfc_normalize(trim(w.spotName)) IN (SELECT nfc_normalize(trim(spot_name)) FROM tourist_spot) AS fixable
FROM weather_info w
WHERE w.spotName NOT IN (SELECT spot_name FROM tourist_spot)
GROUP BY w.spotName
