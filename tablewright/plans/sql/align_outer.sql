WITH history AS (
    SELECT parcelid, count(*) AS n_sales, max(transactiondate) AS last_sale_date
    FROM predictions_2017
    WHERE parcelid IS NOT NULL
    GROUP BY parcelid
)
SELECT coalesce(property.parcelid, history.parcelid) AS parcelid, property.parcelid IS NOT NULL AS on_roll,
       assessed_value, n_sales, last_sale_date
FROM $roll AS property
FULL JOIN history ON property.parcelid = history.parcelid
