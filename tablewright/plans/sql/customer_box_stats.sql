WITH numbers AS (
    SELECT column_name, value::DOUBLE AS value
    FROM mall_customers
    UNPIVOT (value FOR column_name IN (age, annual_income, spending_score))
), quartiles AS (
    SELECT column_name, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM numbers
    GROUP BY column_name
)
SELECT quartiles.*, min(value) AS lower_whisker, max(value) AS upper_whisker, max(n) - count(*) AS n_outliers
FROM quartiles
JOIN numbers USING (column_name)
WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
GROUP BY ALL
