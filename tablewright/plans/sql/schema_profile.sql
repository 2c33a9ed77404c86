WITH stored AS (
    SELECT column_name, column_type, row_number() OVER () - 1 AS position FROM (DESCRIBE properties_2017)
)
SELECT column_name, position::INTEGER AS position,
       if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type,
       if(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
       count(*) FILTER (filled) AS non_null_count
FROM stored
LEFT JOIN $roll_cells AS cells USING (column_name)
GROUP BY ALL
