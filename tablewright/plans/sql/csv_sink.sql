SELECT parcelid, logerror, nullif(transactiondate, '') AS transactiondate
FROM $sales
