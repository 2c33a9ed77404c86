SELECT parcelid, split, bathroomcnt, bedroomcnt, coalesce(poolcnt, 0) AS has_pool, finished_area, lot_area, build_year,
       if(fips = 6059, 1, 0) AS county_orange, if(fips = 6111, 1, 0) AS county_ventura, assessed_value
FROM $roll_in_splits
WHERE bathroomcnt + bedroomcnt + finished_area + lot_area + build_year + assessed_value IS NOT NULL
