SELECT split, count(*) AS n,
       sum(pow(train_line - y, 2)) AS sse, sse / n AS mse, sqrt(mse) AS rmse,
       sum(pow(own_mean - y, 2)) AS baseline_sse, baseline_sse / n AS baseline_mse, sqrt(baseline_mse) AS baseline_rmse,
       sum(pow(train_line - own_mean, 2)) AS ess, ess + sse AS tss, ess / nullif(tss, 0) AS explained_ratio
FROM (SELECT *, avg(y) OVER (PARTITION BY split) AS own_mean FROM $area_and_value)
GROUP BY split
