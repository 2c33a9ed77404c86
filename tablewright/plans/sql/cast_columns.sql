SELECT parcelid, trunc(bathroomcnt)::BIGINT AS bathroomcnt, trunc(taxamount)::BIGINT AS taxamount,
       regionidcity::VARCHAR AS regionidcity, (poolcnt > 0)::INTEGER AS has_pool
FROM $roll
