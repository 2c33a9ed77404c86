-- The sections of a table's summary, from the relations cells, numbers and texts of the including statement.
WITH stats AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS low, max(x) AS high,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           ceil(greatest(log2(nullif(n, 0)) + 1,
                         if(q3 > q1, (high - low) * pow(n, 1 / 3) / (2 * (q3 - q1)), 0))) AS bins
    FROM numbers
    GROUP BY column_name
)
SELECT 'info' AS section, column_name, 'non_null' AS item, sum(filled::DOUBLE) AS value FROM cells GROUP BY ALL
UNION ALL
SELECT 'column_nulls', column_name, 'num_rows_missing', count(*) FILTER (NOT filled) FROM cells GROUP BY ALL
UNION ALL
SELECT 'column_nulls', column_name, 'percent_rows_missing', 100 * avg((NOT filled)::DOUBLE) FROM cells GROUP BY ALL
UNION ALL
SELECT 'row_nulls', '*', gaps::VARCHAR, count(*)
FROM (SELECT count(*) FILTER (NOT filled) AS gaps FROM cells GROUP BY line)
GROUP BY ALL
UNION ALL
SELECT 'describe', column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
       unnest([n, mean, std, low, q1, median, q3, high])
FROM stats
UNION ALL
SELECT 'value_counts', column_name, text, count(*) FROM texts GROUP BY ALL
UNION ALL
SELECT 'histogram', column_name,
       if(high > low, least(floor(bins * (x - low) / (high - low)), bins - 1), 0)::BIGINT::VARCHAR, count(*)
FROM numbers
JOIN stats USING (column_name)
WHERE x IS NOT NULL
GROUP BY ALL
