SELECT regionidcity, count(*) AS n, sqrt(avg(pow(overall_line - y, 2))) AS model_rmse,
       stddev_pop(y) AS baseline_rmse, model_rmse < baseline_rmse AS beats
FROM $area_and_value
WHERE regionidcity IS NOT NULL
GROUP BY regionidcity
