-- One row per parcel and numeric attribute. A gap has a null value.
SELECT parcelid, column_name, value
FROM (
    SELECT parcelid,
           COLUMNS(* EXCLUDE (parcelid, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag))::DOUBLE
    FROM $roll
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE parcelid)))
