SELECT parcelid, transaction_id, transactiondate, logerror
FROM $transaction_rows
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY parcelid ORDER BY transactiondate DESC, transaction_id DESC)
