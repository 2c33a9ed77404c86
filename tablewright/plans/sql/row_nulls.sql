SELECT parcel AS parcelid, (count(*) FILTER (NOT filled))::INTEGER AS num_cols_missing,
       100 * avg((NOT filled)::DOUBLE) AS percent_cols_missing
FROM $roll_cells
WHERE column_name <> 'parcelid'
GROUP BY parcel
ORDER BY num_cols_missing DESC, parcelid
