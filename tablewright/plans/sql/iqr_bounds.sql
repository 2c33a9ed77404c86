SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM $roll_numbers
WHERE column_name IN ('bathroomcnt', 'bedroomcnt', 'finished_area', 'lot_area', 'assessed_value')
GROUP BY column_name
