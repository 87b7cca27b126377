WITH pairs AS $sale_pairs,
boxes AS (
    SELECT county, error_sign, count(*) AS n, quantile_cont(abs_error, 0.25) AS q1,
        quantile_cont(abs_error, 0.5) AS median, quantile_cont(abs_error, 0.75) AS q3
    FROM pairs GROUP BY ALL)
SELECT county, error_sign, n, q1, median, q3,
    min(abs_error) FILTER (inside) AS whisker_low, max(abs_error) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS num_beyond
FROM (SELECT *, abs_error BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM pairs JOIN boxes USING (county, error_sign))
GROUP BY ALL
