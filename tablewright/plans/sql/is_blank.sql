SELECT parcelid, regexp_full_match(propertyzoningdesc, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+') AS is_blank
FROM properties_2017
