SELECT *, position = parcel_rows AS is_last
FROM (
    SELECT parcelid,
        row_number() OVER (
            PARTITION BY parcelid ORDER BY transactiondate NULLS LAST, transaction_id) AS position,
        transaction_id, transactiondate, count(*) OVER (PARTITION BY parcelid) AS parcel_rows
    FROM predictions_2017
    WHERE parcelid IS NOT NULL)
WHERE parcel_rows > 1
