SELECT parcelid, assessed_value, finished_area, lot_area, bathroomcnt, bedroomcnt, build_year
FROM $roll
