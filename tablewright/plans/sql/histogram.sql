WITH numbers AS (
    FROM $roll_numbers
    WHERE value IS NOT NULL
      AND column_name IN ('finished_area', 'lot_area', 'build_year', 'bedroomcnt', 'assessmentyear', 'poolcnt')
), stats AS (
    SELECT column_name, count(*) AS n, min(value) AS low, max(value) - min(value) AS span,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM numbers
    GROUP BY column_name
), binned AS (
    SELECT *, if(span = 0, 1, ceil(greatest(log2(n) + 1, if(iqr > 0, span * pow(n, 1 / 3) / (2 * iqr), 0)))) AS bins,
           if(span = 0, 0, least(floor(bins * (value - low) / span), bins - 1))::BIGINT AS bin
    FROM numbers
    JOIN stats USING (column_name)
)
SELECT column_name, bin, bins::BIGINT AS n_bins,
       if(span = 0, low - 0.5, low + bin * span / bins) AS lo,
       if(span = 0, low + 0.5, low + (bin + 1) * span / bins) AS hi,
       count(*) AS frequency
FROM binned
GROUP BY ALL
