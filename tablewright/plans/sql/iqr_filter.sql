SELECT bathroomcnt, bedroomcnt, finished_area, lot_area, assessed_value, parcelid
FROM $roll
WHERE parcelid NOT IN (SELECT parcelid FROM $outlier_rows)
