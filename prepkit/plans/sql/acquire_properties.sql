WITH homes AS (
    SELECT p.*, logerror, d.* EXCLUDE (id, parcelid, unknown_codes)
    FROM $latest_transaction_per_parcel t
    JOIN $property_rows p ON p.parcelid = t.parcelid
    JOIN $decode_property_codes d ON d.id = p.id
    WHERE year(transactiondate) = 2017
        AND landuse IN ('Single Family Residential', 'Inferred Single Family Residential'))
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM homes
