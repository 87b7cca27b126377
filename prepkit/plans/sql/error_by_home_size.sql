WITH trimmed AS $trim_prepared_properties
SELECT home_size, error_sign, count(*) AS n, avg(abs_error) AS mean_abs_error,
    mean_abs_error - 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_low,
    mean_abs_error + 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_high,
    (SELECT avg(abs_error) FROM trimmed) AS overall_mean
FROM trimmed
GROUP BY home_size, error_sign
