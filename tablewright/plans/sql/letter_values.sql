WITH counties AS (
    SELECT fips, count(*) AS n, list(assessed_value ORDER BY assessed_value) AS sorted
    FROM $roll
    WHERE fips IS NOT NULL AND assessed_value IS NOT NULL
    GROUP BY fips
), depths AS (
    SELECT *, unnest(generate_series(1, greatest(1, floor(log2(n))::BIGINT - 3)))::INTEGER AS depth FROM counties
), positions AS (
    SELECT *, (n - 1) / pow(2, depth + 1) AS position, floor(position)::BIGINT AS outer_rank,
           ceil(position)::BIGINT AS inner_rank, position - outer_rank AS share
    FROM depths
)
SELECT fips, depth, n,
       (1 - share) * sorted[outer_rank + 1] + share * sorted[inner_rank + 1] AS lower_value,
       (1 - share) * sorted[n - outer_rank] + share * sorted[n - inner_rank] AS upper_value
FROM positions
