SELECT parcelid, x, y, overall_line AS yhat, avg(y) OVER () AS baseline
FROM $area_and_value
