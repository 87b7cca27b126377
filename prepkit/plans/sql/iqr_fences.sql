SELECT column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value < lower_fence) AS num_below,
    count(*) FILTER (value > upper_fence) AS num_above
FROM $roll_columns
LEFT JOIN $roll_fences USING (column_name) LEFT JOIN $roll_values USING (column_name)
WHERE column_type = 'DOUBLE'
GROUP BY ALL
