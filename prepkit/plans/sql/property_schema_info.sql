SELECT column_name, position, lower(replace(column_type, 'VARCHAR', 'STRING')) AS data_type,
    count(*) FILTER (filled) AS non_null
FROM $roll_columns LEFT JOIN $roll_cells USING (column_name)
GROUP BY ALL
