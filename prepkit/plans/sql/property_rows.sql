-- The property roll with NaN as null.
SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN NULL
            ELSE COLUMNS(*) END
FROM properties_2017
