WITH cells AS NOT MATERIALIZED (
    FROM $roll_cells
    WHERE column_name <> 'parcelid'
), dense_columns AS (
    SELECT column_name
    FROM cells
    GROUP BY column_name
    HAVING count(*) FILTER (filled) >= round_even(0.6::DOUBLE * count(*), 0)
), sparse_rows AS (
    SELECT parcel
    FROM cells
    JOIN dense_columns USING (column_name)
    GROUP BY parcel
    HAVING count(*) FILTER (filled) < round_even(0.75::DOUBLE * count(*), 0)
)
SELECT CASE WHEN list_contains(kept, alias(COLUMNS(parcels.*))) THEN COLUMNS(parcels.*) END
FROM $roll AS parcels, (SELECT list_append(list(column_name), 'parcelid') AS kept FROM dense_columns)
WHERE parcelid NOT IN (FROM sparse_rows)
