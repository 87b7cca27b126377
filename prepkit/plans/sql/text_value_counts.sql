SELECT column_name, value, count(*) AS num_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM properties_2017
UNPIVOT (value FOR column_name IN (propertycountylandusecode, propertyzoningdesc))
GROUP BY column_name, value
