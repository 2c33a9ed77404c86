SELECT parcelid, max(transactiondate) AS max_transactiondate, max(logerror) AS max_logerror
FROM $sales
WHERE parcelid IS NOT NULL
GROUP BY parcelid
