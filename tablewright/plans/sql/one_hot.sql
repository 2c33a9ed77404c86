WITH indicators AS (
    SELECT regionidcity, 'city_id_' || regionidcity AS hot_column,
           (row_number() OVER (ORDER BY regionidcity) - 1)::INTEGER AS hot_position
    FROM (SELECT DISTINCT regionidcity FROM properties_2017 WHERE regionidcity IS NOT NULL)
    QUALIFY hot_position > 0
)
SELECT parcelid, regionidcity AS city_id, hot_column, hot_position,
       (SELECT count(*) FROM indicators)::INTEGER AS n_indicators
FROM properties_2017
LEFT JOIN indicators USING (regionidcity)
