SELECT * REPLACE (
    nullif(propertycountylandusecode, '') AS propertycountylandusecode,
    nullif(propertyzoningdesc, '') AS propertyzoningdesc,
    nullif(taxdelinquencyflag, '') AS taxdelinquencyflag
)
FROM $roll
