SELECT regionidcity, count(*) AS n, avg(latitude / 1000000) AS centroid_lat, avg(longitude / 1000000) AS centroid_long,
       n * (var_pop(latitude / 1000000) + var_pop(longitude / 1000000)) AS inertia,
       sum(inertia) OVER () AS total_inertia
FROM $roll
WHERE regionidcity IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY regionidcity
