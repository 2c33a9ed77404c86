SELECT customer_id, annual_income, if(annual_income > income_fence, income_fence, annual_income) AS annual_income_capped
FROM $customer_fences
