SELECT parcelid, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag
FROM properties_2017
