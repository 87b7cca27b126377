WITH early AS (
    FROM predictions_2017 WHERE loaded_at < TIMESTAMP '2017-10-01' AND parcelid IS NOT NULL
    QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)),
was AS (
    SELECT parcelid, list(transaction_id ORDER BY transaction_id) AS old_ids
    FROM early WHERE year(transactiondate) = 2017 GROUP BY ALL),
is_now AS (
    SELECT parcelid, transactiondate, list(transaction_id ORDER BY transaction_id) AS ids
    FROM $latest_transaction_per_parcel WHERE year(transactiondate) = 2017 GROUP BY ALL)
SELECT parcelid,
    CASE WHEN old_ids IS NULL THEN 'insert' WHEN ids IS NULL THEN 'delete'
         WHEN ids = old_ids THEN 'same' ELSE 'update' END AS change,
    transactiondate, coalesce(len(ids), 0) AS num_rows, ids[-1] AS last_transaction_id
FROM was FULL JOIN is_now USING (parcelid)
