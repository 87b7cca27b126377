SELECT transaction_id, parcelid, transactiondate, logerror,
    count(*) OVER (PARTITION BY parcelid, transactiondate) AS rows_on_day
FROM $transaction_rows
WHERE parcelid IS NOT NULL
QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
