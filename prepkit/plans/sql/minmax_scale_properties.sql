WITH marked AS (
    SELECT id, EXISTS (FROM predictions_2017 t
                       WHERE t.parcelid = p.parcelid AND year(transactiondate) = 2017) AS in_fit
    FROM properties_2017 p),
ranged AS (
    SELECT *, min(value) FILTER (in_fit) OVER same AS low,
        max(value) FILTER (in_fit) OVER same AS high
    FROM marked LEFT JOIN $roll_values USING (id)
    WINDOW same AS (PARTITION BY column_name))
FROM (SELECT id, in_fit, column_name || '_scaled' AS name,
          (value - low) / if(high = low, 1, high - low) AS scaled
      FROM ranged)
PIVOT (max(scaled) FOR name IN (
    'bedroomcnt_scaled', 'bathroomcnt_scaled', 'calculatedfinishedsquarefeet_scaled',
    'garagetotalsqft_scaled', 'poolcnt_scaled', 'taxamount_scaled', 'latitude_scaled',
    'longitude_scaled', 'lotsizesquarefeet_scaled', 'yearbuilt_scaled'))
