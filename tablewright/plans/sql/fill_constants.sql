SELECT parcelid,
       coalesce(taxdelinquencyyear, 0) AS taxdelinquencyyear,
       coalesce(poolcnt, 0) AS poolcnt,
       coalesce(hashottuborspa, 0) AS hashottuborspa,
       coalesce(airconditioningdesc, 'None') AS airconditioningdesc,
       coalesce(heatingorsystemdesc, 'Other') AS heatingorsystemdesc,
       coalesce(buildingqualitytypeid, -1) AS buildingqualitytypeid
FROM $roll AS property
JOIN $lookup_joins AS descriptions USING (parcelid)
