SELECT column_name, count(*) FILTER (NOT filled) AS num_rows_missing,
    100.0 * num_rows_missing / nullif(count(filled), 0) AS percent_rows_missing
FROM $roll_columns LEFT JOIN $roll_cells USING (column_name)
GROUP BY column_name
