WITH splits AS (
    SELECT split, avg(assessed_value) AS mean, var_pop(assessed_value) AS variance
    FROM $features_and_target
    GROUP BY split
), errors AS (
    SELECT split, variance + pow(mean - max(mean) FILTER (split = 'train') OVER (), 2) AS mse,
           sqrt(mse) AS rmse, if(variance > 0, 1 - mse / variance, (mse = 0)::DOUBLE) AS r2
    FROM splits
)
SELECT 'baseline' AS model,
       max(rmse) FILTER (split = 'train') AS rmse_train, max(r2) FILTER (split = 'train') AS r2_train,
       max(rmse) FILTER (split = 'validate') AS rmse_validate, max(r2) FILTER (split = 'validate') AS r2_validate
FROM errors
