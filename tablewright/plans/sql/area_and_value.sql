-- The parcels with a living area x and a value y, under the lines fitted on all of them and on train.
WITH pairs AS (
    SELECT parcelid, regionidcity, split, finished_area AS x, assessed_value AS y
    FROM $roll_in_splits
    WHERE x IS NOT NULL AND y IS NOT NULL
), overall AS (
    SELECT avg(x) AS mean_x, avg(y) AS mean_y, if(min(x) < max(x), regr_slope(y, x), 0) AS slope FROM pairs
), train AS (
    SELECT avg(x) AS mean_x, avg(y) AS mean_y, if(min(x) < max(x), regr_slope(y, x), 0) AS slope
    FROM pairs
    WHERE split = 'train'
)
SELECT pairs.*,
       overall.mean_y + overall.slope * (x - overall.mean_x) AS overall_line,
       train.mean_y + train.slope * (x - train.mean_x) AS train_line
FROM pairs, overall, train
