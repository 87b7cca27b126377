WITH homes AS $cleaned_homes
SELECT min(id) AS id, * EXCLUDE (id) FROM $home_features GROUP BY ALL
