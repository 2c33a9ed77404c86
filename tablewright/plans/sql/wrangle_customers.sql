WITH dense AS (
    SELECT round_even(0.75::DOUBLE * count(*), 0) AS enough,
           count(gender) >= enough AS keep_gender, count(age) >= enough AS keep_age,
           count(annual_income) >= enough AS keep_income, count(spending_score) >= enough AS keep_score
    FROM mall_customers
), narrowed AS (
    SELECT customer_id, if(keep_gender, gender, NULL) AS gender, if(keep_age, age, NULL) AS age,
           if(keep_income, annual_income, NULL) AS annual_income,
           if(keep_score, spending_score, NULL) AS spending_score,
           keep_gender::INTEGER + keep_age::INTEGER + keep_income::INTEGER + keep_score::INTEGER AS width
    FROM mall_customers, dense
), kept AS (
    SELECT * EXCLUDE width
    FROM narrowed
    WHERE (gender IS NOT NULL)::INTEGER + list_count([age, annual_income, spending_score])
          >= round_even(0.75::DOUBLE * width, 0)
)
SELECT *, annual_income - annual_income_outliers_upper AS annual_income_capped
FROM (WITH mall_customers AS (FROM kept) FROM $upper_excess_columns)
