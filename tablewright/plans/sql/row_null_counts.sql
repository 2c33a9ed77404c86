WITH gaps AS (
    SELECT list_sum(list_value(*COLUMNS(*)))::INTEGER AS num_cols_missing
    FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM $acquire_property_sales)
)
SELECT num_cols_missing, 100 * num_cols_missing / 50 AS percent_cols_missing, count(*) AS num_rows
FROM gaps
GROUP BY ALL
