SELECT id, regionidzip, NULL::VARCHAR AS city FROM $property_rows
UNION ALL SELECT NULL, regionidzip, city FROM $melt_city_zips
