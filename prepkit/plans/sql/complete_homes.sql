-- The prepared homes without any missing value.
FROM $prepare_properties WHERE COLUMNS(*) IS NOT NULL
