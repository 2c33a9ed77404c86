WITH numbers AS (
    FROM (SELECT annual_income::DOUBLE AS annual_income, annual_income_capped FROM $cap_upper)
    UNPIVOT (x FOR column_name IN (COLUMNS(*)))
), bins AS (
    SELECT column_name, unnest(range(20))::INTEGER AS bin,
           min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, bin, low + bin * (high - low) / 20 AS lo, low + (bin + 1) * (high - low) / 20 AS hi,
       count(*) FILTER (least(floor(20 * (x - low) / (high - low)), 19) = bin) AS n
FROM bins
JOIN numbers USING (column_name)
GROUP BY ALL
