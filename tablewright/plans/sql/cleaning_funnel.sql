WITH stages (step, stage) AS (
    VALUES (1, 'acquired'), (2, 'distinct'), (3, 'located'), (4, 'single_family'), (5, 'dense'), (6, 'complete'),
           (7, 'rooms'), (8, 'plausible'), (9, 'within_fences')
), counted AS (
    SELECT step, stage, if(step = 1, (SELECT count(*) FROM $acquire_property_sales), count(last_stage)) AS rows_left
    FROM stages
    LEFT JOIN $cleaning_stages AS sales ON last_stage >= step
    GROUP BY step, stage
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_removed
FROM counted
