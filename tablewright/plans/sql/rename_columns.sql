SELECT parcelid AS parcel_id, logerror AS log_error, transactiondate AS sold_on
FROM $sales
