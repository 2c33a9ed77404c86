WITH numbers AS (
    SELECT fips, assessed_value AS value FROM $roll WHERE fips IS NOT NULL AND value IS NOT NULL
), spreads AS (
    SELECT fips, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, min(value) AS low, max(value) AS high
    FROM numbers
    GROUP BY fips
    HAVING low < high
), grid AS (
    SELECT fips, point::INTEGER AS point, bandwidth,
           low - 2 * bandwidth + point * (high - low + 4 * bandwidth) / 99 AS x
    FROM spreads, range(100) AS points (point)
), curves AS (
    SELECT grid.*, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid
    JOIN numbers USING (fips)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12 * max(density) OVER (PARTITION BY fips), 0, density) AS density)
FROM curves
