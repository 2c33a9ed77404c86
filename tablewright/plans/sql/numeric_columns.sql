SELECT * EXCLUDE (propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag)
FROM $roll
