WITH profiled AS (SELECT * RENAME (id AS record) FROM $property_rows)
FROM $table_profile
