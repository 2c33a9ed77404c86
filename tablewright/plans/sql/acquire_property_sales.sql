SELECT sale.*, property.* EXCLUDE parcelid,
       nullif(airconditioningdesc, '') AS airconditioningdesc,
       nullif(architecturalstyledesc, '') AS architecturalstyledesc,
       nullif(buildingclassdesc, '') AS buildingclassdesc,
       nullif(heatingorsystemdesc, '') AS heatingorsystemdesc,
       nullif(propertylandusedesc, '') AS propertylandusedesc,
       nullif(storydesc, '') AS storydesc,
       nullif(typeconstructiondesc, '') AS typeconstructiondesc
FROM $latest_per_key AS sale
JOIN $csv_round_trip AS property USING (parcelid)
JOIN $lookup_joins AS descriptions USING (parcelid)
