SELECT parcelid, coalesce(unitcnt, 1) AS unitcnt, property.unitcnt IS NULL AS was_missing
FROM $roll AS property
JOIN propertylandusetype USING (propertylandusetypeid)
WHERE propertylandusedesc = 'Single Family Residential' AND coalesce(property.unitcnt, 1) <= 1
