WITH RECURSIVE steps AS (
    SELECT 0 AS round_number, 0::BIGINT AS rows_in, 0::DOUBLE AS lower_fence,
        0::DOUBLE AS upper_fence, list(logerror) AS remaining
    FROM $transaction_rows WHERE logerror IS NOT NULL
    UNION ALL
    SELECT round_number + 1, len(remaining), low, high,
        list_filter(remaining, lambda error: error BETWEEN low AND high)
    FROM (SELECT round_number, remaining,
              list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
              list_aggregate(remaining, 'quantile_cont', 0.75) AS q3,
              q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
          FROM steps WHERE len(remaining) <> rows_in))
SELECT round_number, rows_in, lower_fence, upper_fence, rows_in - len(remaining) AS rows_removed
FROM steps WHERE round_number > 0
