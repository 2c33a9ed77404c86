SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE properties_2017))::INTEGER AS n_columns,
       count(assessed_value) AS n_values, coalesce(sum(assessed_value), 0) AS sum_value,
       avg(assessed_value) AS mean_value, count(*) FILTER (poolcnt > 0) AS n_with_pool
FROM $roll
