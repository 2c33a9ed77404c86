SELECT column_name, count(excess) AS n, avg(excess) AS mean, stddev_samp(excess) AS std, min(excess) AS min,
       quantile_cont(excess, 0.25) AS q1, quantile_cont(excess, 0.5) AS median, quantile_cont(excess, 0.75) AS q3,
       max(excess) AS max
FROM (SELECT nullif(COLUMNS('_outliers_upper'), 0) FROM $upper_excess_columns)
UNPIVOT INCLUDE NULLS (excess FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
