WITH compared AS (
    SELECT 'predictions_2017' AS table_name, count(*) AS n_rows, count(DISTINCT sale) AS n_distinct
    FROM $sales AS sale
    UNION ALL
    SELECT 'mall_customers', count(*), count(DISTINCT (gender, age, annual_income, spending_score))
    FROM mall_customers
    UNION ALL
    SELECT 'flowers', count(*), count(DISTINCT flower)
    FROM (SELECT species, if(isnan(COLUMNS('length|width')), NULL, COLUMNS('length|width')) FROM flowers) AS flower
    UNION ALL
    SELECT 'xy_points', count(*), count(DISTINCT (if(isnan(x), NULL, x), if(isnan(y), NULL, y)))
    FROM xy_points
)
SELECT table_name, n_rows, n_rows - n_distinct AS n_duplicates, n_rows = n_distinct AS passed
FROM compared
