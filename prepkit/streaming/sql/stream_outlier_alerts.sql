WITH fenced AS (
    SELECT *,
        quantile_cont(logerror, 0.25) FILTER (year(transactiondate) < 2017) OVER () AS q1,
        quantile_cont(logerror, 0.75) FILTER (year(transactiondate) < 2017) OVER () AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT DISTINCT * FROM $transaction_rows))
SELECT transaction_id, parcelid, transactiondate, logerror,
    if(logerror < low, 'low', 'high') AS side,
    if(logerror < low, low - logerror, logerror - high) AS excess
FROM fenced
WHERE year(transactiondate) >= 2017 AND logerror NOT BETWEEN low AND high
