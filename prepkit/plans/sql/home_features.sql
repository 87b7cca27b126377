-- The derived features of a table called homes, which the enclosing statement defines.
SELECT id, logerror, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms,
    calculatedfinishedsquarefeet AS area, garagetotalsqft, poolcnt, taxamount AS tax_amount,
    latitude, longitude, lotsizesquarefeet, 2022 - yearbuilt AS age,
    area / nullif(bathrooms + bedrooms, 0) AS openness,
    structuretaxvaluedollarcnt / nullif(area, 0) AS tax_per_sqft,
    taxamount / nullif(taxvaluedollarcnt, 0) AS est_tax_rate,
    taxvaluedollarcnt / nullif(area, 0) AS val_per_sqft,
    CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County'
              WHEN 6111 THEN 'Ventura County' END AS county,
    if(aircon IN ('None', 'Central'), aircon, 'Other') AS aircon,
    if(heating IN ('None', 'Central', 'Floor/Wall'), heating, 'Other') AS heating,
    CASE WHEN area IS NULL OR area <= 0 THEN NULL
         WHEN area <= quantile_cont(calculatedfinishedsquarefeet, 0.25) OVER () THEN 'small'
         WHEN area <= quantile_cont(calculatedfinishedsquarefeet, 0.75) OVER () THEN 'medium'
         ELSE 'large' END AS home_size
FROM homes
WHERE bedroomcnt > 0 OR bathroomcnt > 0
