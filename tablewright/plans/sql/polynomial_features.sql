SELECT parcelid, 1::DOUBLE AS bias, bathroomcnt AS a, bedroomcnt AS b, finished_area AS c,
       a * a AS a_a, a * b AS a_b, a * c AS a_c, b * b AS b_b, b * c AS b_c, c * c AS c_c
FROM $roll
