SELECT parcelid, transactiondate,
       CASE WHEN regexp_full_match(transactiondate[6:7], '[0-9]{2}') THEN transactiondate[6:7]::INTEGER
       END AS month_sold
FROM predictions_2017
