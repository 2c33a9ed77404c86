WITH numbers AS (
    FROM (
        SELECT assessed_value AS value, coalesce(poolcnt, 0) AS has_pool, regionidcity::DOUBLE AS city
        FROM $roll
        WHERE value IS NOT NULL
    )
    UNPIVOT (level FOR category IN (has_pool, city))
), quartiles AS (
    SELECT category, level, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM numbers
    GROUP BY ALL
)
SELECT quartiles.*, min(value) AS lower_whisker, max(value) AS upper_whisker, max(n) - count(*) AS n_outliers
FROM quartiles
JOIN numbers USING (category, level)
WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
GROUP BY ALL
