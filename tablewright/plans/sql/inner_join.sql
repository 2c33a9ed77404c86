SELECT sale.*, regionidcity, assessed_value
FROM $sales AS sale
JOIN $roll AS property USING (parcelid)
