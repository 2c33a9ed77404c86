-- Each distinct acquired sale in cleaned form, with the number of the last cleaning stage that it passes.
WITH filled AS MATERIALIZED (
    SELECT * REPLACE (
               coalesce(taxdelinquencyyear, 0) AS taxdelinquencyyear,
               coalesce(poolcnt, 0) AS poolcnt,
               coalesce(hashottuborspa, 0) AS hashottuborspa,
               coalesce(heatingorsystemdesc, 'Other') AS heatingorsystemdesc,
               CASE WHEN airconditioningdesc IS NULL THEN 'None'
                    WHEN airconditioningdesc = 'Wall Unit' THEN 'Yes'
                    WHEN airconditioningdesc IN ('None', 'Central', 'Yes') THEN airconditioningdesc
               END AS airconditioningdesc
           ),
           CASE WHEN regexp_full_match(transactiondate[6:7], '[0-9]{2}') THEN transactiondate[6:7]::INTEGER
           END AS month_sold,
           row_number() OVER () AS sale
    FROM (SELECT DISTINCT * FROM $acquire_property_sales)
), cells AS (
    FROM (
        SELECT sale, COLUMNS(* EXCLUDE sale) IS NOT NULL
        FROM filled
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND propertylandusedesc = 'Single Family Residential'
    )
    UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE sale)))
), dense_columns AS (
    SELECT column_name FROM cells GROUP BY ALL HAVING count(*) FILTER (present) >= round_even(0.6::DOUBLE * count(*), 0)
), dense_rows AS (
    SELECT sale
    FROM cells
    JOIN dense_columns USING (column_name)
    GROUP BY sale
    HAVING count(*) FILTER (present) >= round_even(0.75::DOUBLE * count(*), 0)
), homes AS MATERIALIZED (
    SELECT parcelid, trunc(assessed_value)::BIGINT AS property_value, logerror,
           trunc(finished_area)::BIGINT AS square_feet, trunc(lot_area)::BIGINT AS lot_size_sqft,
           trunc(bathroomcnt)::BIGINT AS bathrooms, (bathroomcnt - floor(bathroomcnt) = 0.5)::INTEGER AS has_halfbath,
           trunc(bedroomcnt)::BIGINT AS bedrooms, trunc(roomcnt)::BIGINT AS rooms,
           trunc(hashottuborspa)::BIGINT AS has_hottub, trunc(poolcnt)::BIGINT AS has_pool,
           airconditioningdesc AS ac_type, heatingorsystemdesc AS heating_type, month_sold,
           trunc(build_year)::BIGINT AS year_built, trunc(taxdelinquencyyear)::BIGINT AS years_tax_delinquent,
           coalesce(buildingqualitytypeid, -1) AS bldg_quality_score,
           latitude / 1000000 AS lat, longitude / 1000000 AS long,
           CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
           regionidcity AS city_id, trunc(regionidzip)::BIGINT AS zip_code,
           (fips = 6059)::INTEGER AS county_orange, (fips = 6111)::INTEGER AS county_ventura, sale,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 2
                WHEN propertylandusedesc IS DISTINCT FROM 'Single Family Residential' THEN 3
                WHEN sale NOT IN (FROM dense_rows) THEN 4
                WHEN airconditioningdesc IS NULL
                  OR assessed_value + logerror + finished_area + lot_area + bathroomcnt + bedroomcnt + roomcnt
                     + month_sold + build_year + fips + regionidcity + regionidzip IS NULL THEN 5
                WHEN bathroomcnt < 1 OR bedroomcnt < 1 THEN 6
                WHEN regionidzip > 99999 OR taxdelinquencyyear >= 20 THEN 7
                ELSE 8
           END AS last_stage
    FROM filled
), measures AS (
    SELECT sale, x, quantile_cont(x, 0.25) OVER same AS q1, quantile_cont(x, 0.75) OVER same AS q3
    FROM (FROM homes WHERE last_stage = 8)
    UNPIVOT (x FOR measure IN (bathrooms, bedrooms, square_feet, lot_size_sqft, property_value))
    WINDOW same AS (PARTITION BY measure)
), within_fences AS (
    SELECT sale FROM measures GROUP BY sale HAVING bool_and(x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
)
SELECT * EXCLUDE sale REPLACE (if(sale IN (FROM within_fences), 9, last_stage) AS last_stage)
FROM homes
