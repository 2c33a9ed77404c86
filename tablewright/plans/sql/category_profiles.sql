WITH numbers AS MATERIALIZED (
    FROM (
        FROM (
            SELECT county, ac_type, has_pool::VARCHAR AS has_pool,
                   property_value::DOUBLE AS property_value, square_feet::DOUBLE AS square_feet
            FROM $clean_properties
        )
        UNPIVOT (level FOR category IN (county, ac_type, has_pool))
    )
    UNPIVOT (v FOR measure IN (property_value, square_feet))
), stats AS (
    SELECT category, level, measure, count(*) AS n, min(v) AS low, max(v) AS high,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
           stddev_samp(v) * pow(n, -0.2) AS bandwidth
    FROM numbers
    GROUP BY category, level, measure
), boxes AS (
    SELECT category, level, measure, [n, q1, median, q3, min(v), max(v), n - count(*)] AS box
    FROM stats
    JOIN numbers USING (category, level, measure)
    WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    GROUP BY category, level, measure, n, q1, median, q3
), depths AS (
    SELECT category, level, measure, count(*) AS n, list(v ORDER BY v) AS sorted,
           unnest(generate_series(1, greatest(1, floor(log2(n))::BIGINT - 3)))::INTEGER AS depth
    FROM numbers
    GROUP BY category, level, measure
), letters AS (
    SELECT *, (n - 1) / pow(2, depth + 1) AS position, floor(position)::BIGINT AS outer_rank,
           ceil(position)::BIGINT AS inner_rank, position - outer_rank AS share
    FROM depths
), grid AS (
    SELECT category, level, measure, bandwidth, point::INTEGER AS point,
           low - 2 * bandwidth + point * (high - low + 4 * bandwidth) / 99 AS x
    FROM stats, range(100) AS points (point)
    WHERE low < high
), curves AS (
    SELECT grid.*, avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid
    JOIN numbers USING (category, level, measure)
    GROUP BY ALL
)
SELECT category, level, measure,
       unnest(['n', 'q1', 'median', 'q3', 'lower_whisker', 'upper_whisker', 'n_outliers']) AS stat,
       0 AS idx, unnest(box) AS value
FROM boxes
UNION ALL
SELECT category, level, measure, unnest(['lower_value', 'upper_value']), depth,
       unnest([(1 - share) * sorted[outer_rank + 1] + share * sorted[inner_rank + 1],
               (1 - share) * sorted[n - outer_rank] + share * sorted[n - inner_rank]])
FROM letters
UNION ALL
SELECT category, level, measure, unnest(['x', 'density']), point, unnest([x, if(density < 1e-12 * peak, 0, density)])
FROM (SELECT *, max(density) OVER (PARTITION BY category, level, measure) AS peak FROM curves)
