SELECT column_name, n, (SELECT count(*) FROM properties_2017) - n AS num_missing,
    mean, std, min_value, max_value
FROM $describe_numeric_columns JOIN $roll_columns USING (column_name)
WHERE column_type = 'DOUBLE'
