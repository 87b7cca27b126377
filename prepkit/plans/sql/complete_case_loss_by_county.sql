WITH cells AS (
    SELECT *, count_if(filled) OVER same >= round(0.64 * count(*) OVER same) AS is_dense,
        column_name IN ('garagetotalsqft', 'poolcnt') AS has_default,
        column_name IN (
            'bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'yearbuilt', 'latitude',
            'longitude', 'lotsizesquarefeet', 'taxamount', 'taxvaluedollarcnt',
            'structuretaxvaluedollarcnt') AS is_needed
    FROM $roll_cells WINDOW same AS (PARTITION BY column_name)),
records AS (
    SELECT record_fips, bool_and(filled) FILTER (is_dense) AS dense,
        bool_and(filled) FILTER (is_needed OR has_default) AS raw,
        bool_and(filled) FILTER (is_needed) AS defaulted
    FROM cells GROUP BY record, record_fips)
SELECT record_fips AS fips, count(*) AS num_rows, count(*) FILTER (dense) AS complete_dense,
    count(*) FILTER (raw) AS complete_raw, count(*) FILTER (defaulted) AS complete_filled
FROM records GROUP BY record_fips
