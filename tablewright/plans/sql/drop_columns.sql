SELECT * EXCLUDE (id, rawcensustractandblock, censustractandblock)
FROM $roll
