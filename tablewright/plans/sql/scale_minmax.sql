WITH numbers AS (
    FROM (SELECT parcelid, split, finished_area, lot_area, build_year FROM $roll_in_splits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (finished_area, lot_area, build_year))
), learned AS (
    SELECT column_name, min(value) AS centre, max(value) - min(value) AS spread
    FROM numbers
    WHERE split = 'train'
    GROUP BY column_name
), scaled AS (
    SELECT parcelid, split, column_name, (value - centre) / if(spread = 0, 1, spread) AS value
    FROM numbers
    LEFT JOIN learned USING (column_name)
)
SELECT *
FROM scaled
PIVOT (max(value) FOR column_name IN ('finished_area', 'lot_area', 'build_year'))
