WITH roll AS $property_rows,
quartiles AS (
    SELECT regionidzip, quantile_cont(taxvaluedollarcnt, 0.25) AS q1,
        quantile_cont(taxvaluedollarcnt, 0.75) AS q3
    FROM roll GROUP BY regionidzip)
SELECT id, regionidzip, taxvaluedollarcnt,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    if(taxvaluedollarcnt < lower_fence, 'low', 'high') AS side
FROM roll JOIN quartiles USING (regionidzip)
WHERE taxvaluedollarcnt NOT BETWEEN lower_fence AND upper_fence
