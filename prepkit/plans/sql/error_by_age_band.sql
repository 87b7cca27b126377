WITH pairs AS (FROM $sale_pairs WHERE logerror IS NOT NULL)
SELECT CASE WHEN age <= 25 THEN '(0, 25]' WHEN age <= 50 THEN '(25, 50]' ELSE '(50, 100]'
       END AS age_band,
    error_sign, count(*) AS n, avg(abs_error) AS mean_abs_error,
    mean_abs_error - 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_low,
    mean_abs_error + 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_high,
    (SELECT avg(abs_error) FROM pairs) AS overall_mean
FROM pairs WHERE age > 0 AND age <= 100
GROUP BY age_band, error_sign
