WITH points AS (
    FROM (SELECT county, error_sign, age AS x, abs_error AS y FROM $sale_pairs)
    WHERE COLUMNS(*) IS NOT NULL),
lines AS (
    SELECT county, error_sign, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared, regr_sxx(y, x) AS sxx
    FROM points GROUP BY county, error_sign HAVING count(*) >= 3 AND min(x) < max(x))
SELECT county, error_sign, count(*) AS n, slope, intercept, r_squared,
    sqrt(sum((y - intercept - slope * x) ** 2) / (n - 2) / sxx) AS slope_se
FROM points LEFT JOIN lines USING (county, error_sign)
GROUP BY county, error_sign, slope, intercept, r_squared, sxx
