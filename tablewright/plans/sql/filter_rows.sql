SELECT parcelid, bathroomcnt, bedroomcnt, regionidzip, taxdelinquencyyear
FROM $roll
WHERE bathroomcnt >= 1 AND bedroomcnt >= 1
  AND (regionidzip IS NULL OR regionidzip <= 99999)
  AND (taxdelinquencyyear IS NULL OR taxdelinquencyyear < 20)
