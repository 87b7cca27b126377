SELECT DISTINCT ON (county, error_sign, home_size) county, error_sign, home_size,
    count(*) OVER cell AS n, avg(abs_error) OVER cell AS mean_abs_error,
    avg(abs_error) OVER (PARTITION BY error_sign, home_size) AS all_counties_mean,
    avg(abs_error) OVER () AS overall_mean
FROM $trim_prepared_properties
WINDOW cell AS (PARTITION BY county, error_sign, home_size)
