SELECT column_name, value, count(*) AS n,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM $categorical_columns
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE parcelid)))
GROUP BY column_name, value
