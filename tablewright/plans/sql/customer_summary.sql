WITH customers AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * EXCLUDE customer_id FROM mall_customers
), cells AS (
    FROM (SELECT line, COLUMNS(* EXCLUDE line) IS NOT NULL FROM customers)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE line)))
), numbers AS (
    FROM (SELECT COLUMNS(* EXCLUDE (line, gender))::DOUBLE FROM customers)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), texts AS (
    FROM (SELECT gender FROM customers) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
)
FROM $summary_sections
