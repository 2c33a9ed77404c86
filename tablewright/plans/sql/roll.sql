-- The properties, with NaN as null.
SELECT * REPLACE (
    if(isnan(bathroomcnt), NULL, bathroomcnt) AS bathroomcnt,
    if(isnan(bedroomcnt), NULL, bedroomcnt) AS bedroomcnt,
    if(isnan(buildingqualitytypeid), NULL, buildingqualitytypeid) AS buildingqualitytypeid,
    if(isnan(calculatedbathnbr), NULL, calculatedbathnbr) AS calculatedbathnbr,
    if(isnan(finished_area), NULL, finished_area) AS finished_area,
    if(isnan(finishedsquarefeet12), NULL, finishedsquarefeet12) AS finishedsquarefeet12,
    if(isnan(fips), NULL, fips) AS fips,
    if(isnan(fullbathcnt), NULL, fullbathcnt) AS fullbathcnt,
    if(isnan(garagecarcnt), NULL, garagecarcnt) AS garagecarcnt,
    if(isnan(garagetotalsqft), NULL, garagetotalsqft) AS garagetotalsqft,
    if(isnan(hashottuborspa), NULL, hashottuborspa) AS hashottuborspa,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(lot_area), NULL, lot_area) AS lot_area,
    if(isnan(poolcnt), NULL, poolcnt) AS poolcnt,
    if(isnan(rawcensustractandblock), NULL, rawcensustractandblock) AS rawcensustractandblock,
    if(isnan(regionidcounty), NULL, regionidcounty) AS regionidcounty,
    if(isnan(regionidzip), NULL, regionidzip) AS regionidzip,
    if(isnan(roomcnt), NULL, roomcnt) AS roomcnt,
    if(isnan(unitcnt), NULL, unitcnt) AS unitcnt,
    if(isnan(build_year), NULL, build_year) AS build_year,
    if(isnan(structuretaxvaluedollarcnt), NULL, structuretaxvaluedollarcnt) AS structuretaxvaluedollarcnt,
    if(isnan(assessed_value), NULL, assessed_value) AS assessed_value,
    if(isnan(assessmentyear), NULL, assessmentyear) AS assessmentyear,
    if(isnan(landtaxvaluedollarcnt), NULL, landtaxvaluedollarcnt) AS landtaxvaluedollarcnt,
    if(isnan(taxamount), NULL, taxamount) AS taxamount,
    if(isnan(taxdelinquencyyear), NULL, taxdelinquencyyear) AS taxdelinquencyyear,
    if(isnan(censustractandblock), NULL, censustractandblock) AS censustractandblock
)
FROM properties_2017
