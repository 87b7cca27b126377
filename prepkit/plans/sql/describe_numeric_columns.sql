SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM $roll_columns LEFT JOIN $roll_values USING (column_name)
WHERE column_type <> 'VARCHAR' AND column_name NOT IN ('id', 'parcelid')
GROUP BY column_name
