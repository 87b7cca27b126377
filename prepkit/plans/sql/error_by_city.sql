SELECT city, count(*) AS n, count(DISTINCT parcelid) AS num_parcels,
    avg(logerror) AS mean_logerror, avg(abs_error) AS mean_abs_error
FROM $sale_pairs LEFT JOIN (SELECT DISTINCT * FROM $melt_city_zips) USING (regionidzip)
WHERE logerror IS NOT NULL
GROUP BY city
