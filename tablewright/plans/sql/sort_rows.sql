SELECT parcelid, assessed_value, row_number() OVER (ORDER BY assessed_value DESC NULLS LAST, parcelid) AS position
FROM $roll
ORDER BY position
