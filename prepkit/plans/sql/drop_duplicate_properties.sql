SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM $property_rows GROUP BY ALL
