SELECT parcelid, latitude / 1000000 AS lat, longitude / 1000000 AS long, lot_area - finished_area AS unbuilt_area,
       CASE WHEN lot_area >= 0 THEN sqrt(lot_area) END AS lot_side
FROM $roll
