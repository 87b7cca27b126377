-- One row per cell of the property roll, saying whether it is filled.
FROM (SELECT id AS record, fips AS record_fips, COLUMNS(*) IS NOT NULL FROM $property_rows)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (record, record_fips))))
