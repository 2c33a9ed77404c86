WITH scores AS (
    SELECT parcelid, split, nullif(buildingqualitytypeid, -1) AS score FROM $roll_in_splits
), known AS (
    SELECT score FROM scores WHERE split = 'train' AND score IS NOT NULL
)
SELECT parcelid, split,
       coalesce(score, (SELECT avg(score) FROM known)) AS quality_mean,
       coalesce(score, (SELECT median(score) FROM known)) AS quality_median,
       coalesce(score, (SELECT score FROM known GROUP BY score ORDER BY count(*) DESC, score LIMIT 1))
           AS quality_most_frequent,
       coalesce(score, 0) AS quality_constant
FROM scores
