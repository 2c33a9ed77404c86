SELECT * EXCLUDE on_roll
FROM $align_outer
WHERE on_roll AND n_sales IS NOT NULL
