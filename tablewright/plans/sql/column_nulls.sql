SELECT column_name, count(*) FILTER (NOT filled) AS num_rows_missing,
       100 * avg((NOT filled)::DOUBLE) AS percent_rows_missing
FROM (DESCRIBE properties_2017)
LEFT JOIN $roll_cells AS cells USING (column_name)
GROUP BY column_name
