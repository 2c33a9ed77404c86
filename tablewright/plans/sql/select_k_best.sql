SELECT feature,
       list_position(['bathroomcnt', 'bedroomcnt', 'has_pool', 'finished_area', 'lot_area', 'build_year',
                      'county_orange', 'county_ventura'], feature) AS position
FROM $f_score_ranking
WHERE feature_rank <= 3
ORDER BY position
