WITH excesses AS (
    SELECT id, column_name || '_upper_outliers' AS name, greatest(value - upper_fence, 0) AS excess
    FROM $roll_values JOIN $roll_fences USING (column_name))
FROM (SELECT id, name, excess FROM properties_2017 LEFT JOIN excesses USING (id))
PIVOT (max(excess) FOR name IN (
    'bathroomcnt_upper_outliers', 'calculatedfinishedsquarefeet_upper_outliers',
    'lotsizesquarefeet_upper_outliers', 'taxvaluedollarcnt_upper_outliers',
    'landtaxvaluedollarcnt_upper_outliers', 'taxamount_upper_outliers'))
