SELECT customer_id, gender, age, annual_income, spending_score,
       age - least(age, age_fence) AS age_outliers_upper,
       annual_income - least(annual_income, income_fence) AS annual_income_outliers_upper,
       spending_score - least(spending_score, score_fence) AS spending_score_outliers_upper
FROM $customer_fences
