SELECT customer_id, gender, age, annual_income, spending_score
FROM $customer_fences
WHERE annual_income > income_floor AND annual_income < income_fence
