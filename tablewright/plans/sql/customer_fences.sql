-- Each customer beside the fences of the numeric attributes.
WITH quartiles AS (
    SELECT quantile_cont(age, [0.25, 0.75]) AS ages,
           quantile_cont(annual_income, [0.25, 0.75]) AS incomes,
           quantile_cont(spending_score, [0.25, 0.75]) AS scores
    FROM mall_customers
)
SELECT mall_customers.*,
       ages[2] + 1.5 * (ages[2] - ages[1]) AS age_fence,
       incomes[1] - 1.5 * (incomes[2] - incomes[1]) AS income_floor,
       incomes[2] + 1.5 * (incomes[2] - incomes[1]) AS income_fence,
       scores[2] + 1.5 * (scores[2] - scores[1]) AS score_fence
FROM mall_customers, quartiles
