-- One row per filled numeric cell of the property roll.
FROM (SELECT id, COLUMNS(
        * EXCLUDE (id, parcelid, propertycountylandusecode, propertyzoningdesc))::DOUBLE
      FROM $property_rows)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
