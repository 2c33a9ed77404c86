SELECT regionidcity, count(*) AS n_rows, avg(assessed_value) AS mean_assessed_value,
       avg(finished_area) AS mean_finished_area, avg(lot_area) AS mean_lot_area, avg(build_year) AS mean_build_year
FROM $roll
WHERE regionidcity IS NOT NULL
GROUP BY regionidcity
