SELECT parcelid, trunc(bathroomcnt)::BIGINT AS bathrooms,
       (bathroomcnt - floor(bathroomcnt) = 0.5)::INTEGER AS has_halfbath
FROM $roll
