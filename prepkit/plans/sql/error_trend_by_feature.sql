WITH points AS (
    SELECT feature, x, abs_error AS y
    FROM (FROM $sale_pairs WHERE logerror IS NOT NULL)
    UNPIVOT (x FOR feature IN (
        bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, garagetotalsqft, taxamount,
        latitude, longitude, lotsizesquarefeet, age, logerror))),
lines AS (
    SELECT feature, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared, regr_sxx(y, x) AS sxx
    FROM points GROUP BY feature HAVING count(*) >= 3 AND min(x) < max(x))
SELECT feature, count(x) AS n, slope, intercept, r_squared,
    sqrt(sum((y - intercept - slope * x) ** 2) / (n - 2) / sxx) AS slope_se
FROM unnest(['bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'garagetotalsqft',
             'taxamount', 'latitude', 'longitude', 'lotsizesquarefeet', 'age',
             'logerror']) f(feature)
LEFT JOIN points USING (feature) LEFT JOIN lines USING (feature)
GROUP BY feature, slope, intercept, r_squared, sxx
