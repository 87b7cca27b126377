WITH numbers AS (
    SELECT name, value, quantile_cont(value, 0.25) OVER same AS low,
        quantile_cont(value, 0.75) OVER same AS high
    FROM $customer_rows UNPIVOT (value FOR name IN (age, income, spend_score))
    WINDOW same AS (PARTITION BY name)),
excesses AS (
    SELECT name, value - (high + 1.5 * (high - low)) AS excess FROM numbers WHERE excess > 0)
SELECT name || '_upper_outliers' AS column_name, count(excess) AS n, avg(excess) AS mean,
    stddev_samp(excess) AS std, min(excess) AS min_value, quantile_cont(excess, 0.25) AS q1,
    quantile_cont(excess, 0.5) AS median, quantile_cont(excess, 0.75) AS q3,
    max(excess) AS max_value
FROM (VALUES ('age'), ('income'), ('spend_score')) m(name) LEFT JOIN excesses USING (name)
GROUP BY name
