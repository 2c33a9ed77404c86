SELECT * EXCLUDE last_stage
FROM $cleaning_stages
WHERE last_stage = 9
