WITH beyond AS (
    SELECT id, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM $roll_values JOIN $roll_fences USING (column_name)
    WHERE value NOT BETWEEN lower_fence AND upper_fence AND column_name IN (
        'bathroomcnt', 'bedroomcnt', 'calculatedfinishedsquarefeet', 'garagetotalsqft', 'latitude',
        'longitude', 'lotsizesquarefeet', 'taxamount', 'yearbuilt')
    GROUP BY id)
SELECT id, names IS NOT NULL AS is_outlier, coalesce(names, '') AS outlier_columns
FROM properties_2017 LEFT JOIN beyond USING (id)
