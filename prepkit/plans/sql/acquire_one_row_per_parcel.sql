WITH last_sale AS (
    FROM $transaction_rows WHERE year(transactiondate) = 2017
    QUALIFY 1 = row_number() OVER (
        PARTITION BY parcelid ORDER BY transactiondate DESC, transaction_id DESC)),
first_located AS (
    FROM $property_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY parcelid))
SELECT p.*, transaction_id, transactiondate, logerror, d.* EXCLUDE (id, parcelid, unknown_codes)
FROM first_located p
JOIN last_sale t ON t.parcelid = p.parcelid
JOIN $decode_property_codes d ON d.id = p.id
