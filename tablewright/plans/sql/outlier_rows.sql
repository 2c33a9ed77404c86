SELECT parcelid, column_name, value, if(value > upper_fence, 'upper', 'lower') AS side,
       if(value > upper_fence, upper_fence, lower_fence) AS fence,
       count(*) OVER (PARTITION BY column_name, value > upper_fence) AS side_count
FROM $roll_numbers AS numbers
JOIN $iqr_bounds AS bounds USING (column_name)
WHERE value < lower_fence OR value > upper_fence
