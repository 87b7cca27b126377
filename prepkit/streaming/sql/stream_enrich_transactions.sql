WITH first_record AS (
    SELECT id, parcelid, fips, propertylandusedesc AS landuse
    FROM $property_rows NATURAL LEFT JOIN propertylandusetype
    QUALIFY id = min(id) OVER (PARTITION BY parcelid))
SELECT DISTINCT transaction_id, parcelid, transactiondate, logerror, id, fips, landuse,
    CASE WHEN id IS NULL THEN 'no_property'
         WHEN transactiondate IS NULL THEN 'no_date'
         WHEN year(transactiondate) <> 2017 THEN 'other_year'
         WHEN landuse IN ('Single Family Residential', 'Inferred Single Family Residential')
             THEN 'accepted'
         ELSE 'other_land_use' END AS status
FROM $transaction_rows LEFT JOIN first_record USING (parcelid)
