WITH pairs AS (FROM $sale_pairs WHERE logerror IS NOT NULL)
SELECT county, bedroomcnt AS bedrooms, error_sign, count(*) AS n, avg(abs_error) AS mean_abs_error,
    mean_abs_error - 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_low,
    mean_abs_error + 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_high,
    (SELECT avg(abs_error) FROM pairs) AS overall_mean
FROM pairs WHERE county IS NOT NULL AND bedroomcnt IS NOT NULL
GROUP BY county, bedroomcnt, error_sign
