SELECT column_name, unnest([1, 5, 25, 50, 75, 95, 99]) AS percent,
       unnest(quantile_cont(value, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS value
FROM $roll_numbers
WHERE column_name IN ('assessed_value', 'taxamount', 'finished_area', 'lot_area', 'latitude', 'longitude')
GROUP BY column_name
