WITH trimmed AS $trim_prepared_properties
SELECT column_name, value, count(*) AS n, avg(abs_error) AS mean_abs_error,
    mean_abs_error - 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_low,
    mean_abs_error + 1.96 * stddev_samp(abs_error) / sqrt(n) AS ci_high,
    (SELECT avg(abs_error) FROM trimmed) AS overall_mean
FROM trimmed UNPIVOT (value FOR column_name IN (county, aircon, heating, home_size))
GROUP BY column_name, value
