SELECT parcelid, latitude, longitude, assessed_value, finished_area, lot_area, bathroomcnt, bedroomcnt, build_year,
       buildingqualitytypeid
FROM $roll
WHERE latitude + longitude + assessed_value + finished_area + lot_area + bathroomcnt + bedroomcnt + build_year
      IS NOT NULL
