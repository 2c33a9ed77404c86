WITH homes AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * EXCLUDE parcelid FROM $clean_properties
), cells AS (
    FROM (SELECT line, COLUMNS(* EXCLUDE line) IS NOT NULL FROM homes)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE line)))
), numbers AS (
    FROM (SELECT COLUMNS(* EXCLUDE (line, ac_type, heating_type, county))::DOUBLE FROM homes)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), texts AS (
    FROM (SELECT ac_type, heating_type, county FROM homes) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
)
FROM $summary_sections
