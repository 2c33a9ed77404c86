SELECT parcelid, fips, CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county
FROM $roll
