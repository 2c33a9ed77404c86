SELECT customer_id, annual_income, annual_income_outliers_upper
FROM $upper_excess_columns
