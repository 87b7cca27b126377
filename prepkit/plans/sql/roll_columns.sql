-- One row per column of the property roll.
SELECT column_name, column_type, (row_number() OVER () - 1)::INTEGER AS position
FROM (DESCRIBE properties_2017)
