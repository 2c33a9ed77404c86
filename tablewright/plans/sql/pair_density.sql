WITH measures AS (
    SELECT flower_id, coalesce(species, '(missing)') AS species, measure, value,
           list_position(['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], measure) AS position,
           min(value) OVER same AS low, max(value) OVER same AS high
    FROM flowers
    UNPIVOT (value FOR measure IN (sepal_length, sepal_width, petal_length, petal_width))
    WHERE NOT isnan(value)
    WINDOW same AS (PARTITION BY measure)
), binned AS (
    SELECT *, if(low < high, least(floor((20 * (value - low)) / (high - low)), 19), 0)::INTEGER AS bin FROM measures
)
SELECT x.measure AS x_column, y.measure AS y_column, x.species, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned AS x
JOIN binned AS y ON x.flower_id = y.flower_id AND x.position < y.position
GROUP BY ALL
