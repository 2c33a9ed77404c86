-- The roll, with the split that each parcel's key gives it.
SELECT *, CASE (parcelid % 5 + 5) % 5 WHEN 3 THEN 'validate' WHEN 4 THEN 'test' ELSE 'train' END AS split
FROM $roll
