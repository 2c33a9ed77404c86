WITH numbers AS (
    SELECT assessed_value AS value FROM $roll WHERE value IS NOT NULL
), stats AS (
    SELECT count(*) AS n, avg(value) AS mean, min(value) AS low, max(value) - min(value) AS span,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           ceil(greatest(log2(n) + 1, if(q3 > q1, span * pow(n, 1 / 3) / (2 * (q3 - q1)), 0))) AS bins
    FROM numbers
), box AS (
    SELECT min(value) AS lower_whisker, max(value) AS upper_whisker, max(n) - count(*) AS n_outliers
    FROM numbers, stats
    WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), counts AS (
    SELECT if(span = 0, 0, least(floor(bins * (value - low) / span), bins - 1))::BIGINT AS bin, count(*) AS frequency
    FROM numbers, stats
    GROUP BY ALL
)
SELECT bin, if(span = 0, low - 0.5, low + bin * span / bins) AS lo,
       if(span = 0, low + 0.5, low + (bin + 1) * span / bins) AS hi, frequency, mean, q1, median, q3, box.*
FROM counts, stats, box
