WITH latest AS $latest_transaction_per_parcel,
in_year AS (FROM latest WHERE year(transactiondate) = 2017),
with_record AS (FROM in_year JOIN $decode_property_codes USING (parcelid)),
stages AS (
    SELECT 1 AS stage, parcelid FROM predictions_2017
    UNION ALL SELECT 2, parcelid FROM predictions_2017
        WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
    UNION ALL SELECT 3, parcelid FROM latest
    UNION ALL SELECT 4, parcelid FROM in_year
    UNION ALL SELECT 5, parcelid FROM with_record
    UNION ALL SELECT 6, parcelid FROM with_record
        WHERE landuse IN ('Single Family Residential', 'Inferred Single Family Residential'))
SELECT n.stage, stage_name, count(s.stage) AS num_rows, count(DISTINCT parcelid) AS num_parcels
FROM (VALUES (1, 'all'), (2, 'usable'), (3, 'latest'), (4, 'in_year'), (5, 'matched'),
             (6, 'single_family')) n(stage, stage_name)
LEFT JOIN stages s ON s.stage = n.stage
GROUP BY ALL
