SELECT record_fips AS fips, column_name, count(*) AS num_rows,
    count(*) FILTER (NOT filled) AS num_missing, num_missing / num_rows AS fraction_missing
FROM $roll_cells
WHERE record_fips IS NOT NULL AND column_name NOT IN ('id', 'fips')
GROUP BY record_fips, column_name
