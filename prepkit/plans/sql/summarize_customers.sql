WITH profiled AS (SELECT * RENAME (customer_id AS record) FROM $customer_rows)
FROM $table_profile
