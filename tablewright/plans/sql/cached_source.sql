SELECT * REPLACE (nullif(gender, '') AS gender), true AS from_cache
FROM mall_customers
