SELECT *
FROM $sales
WHERE parcelid IS NOT NULL AND transactiondate >= '2017-01-01' AND transactiondate < '2018-01-01'
QUALIFY rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) = 1
