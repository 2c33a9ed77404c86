SELECT *
FROM $roll
ORDER BY parcelid
LIMIT 5
