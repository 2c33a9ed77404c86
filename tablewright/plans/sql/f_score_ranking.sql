WITH features AS (
    FROM unnest(['bathroomcnt', 'bedroomcnt', 'has_pool', 'finished_area', 'lot_area', 'build_year',
                 'county_orange', 'county_ventura']) WITH ORDINALITY AS listed (feature, position)
), pairs AS (
    FROM (SELECT COLUMNS(* EXCLUDE (parcelid, split))::DOUBLE FROM $features_and_target)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE assessed_value)))
), scores AS (
    SELECT feature, position, count(x) AS n, pow(corr(x, assessed_value), 2) AS r2,
           CASE WHEN n < 3 OR min(x) = max(x) OR min(assessed_value) = max(assessed_value) THEN 0
                WHEN r2 >= 1 THEN 'Infinity'
                ELSE r2 * (n - 2) / (1 - r2)
           END AS f_score
    FROM features
    LEFT JOIN pairs USING (feature)
    GROUP BY feature, position
)
SELECT feature, (row_number() OVER (ORDER BY f_score DESC, position DESC))::INTEGER AS feature_rank, f_score
FROM scores
