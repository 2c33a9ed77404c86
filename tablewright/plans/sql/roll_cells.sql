-- One row per parcel and column, saying whether the parcel fills it.
SELECT parcel, column_name, filled
FROM (SELECT parcelid AS parcel, COLUMNS(*) IS NOT NULL FROM $roll)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE parcel)))
