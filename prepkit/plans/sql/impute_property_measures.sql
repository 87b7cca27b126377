WITH cells AS (
    FROM $property_rows
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, yearbuilt, latitude, longitude,
        lotsizesquarefeet, taxamount, taxvaluedollarcnt, structuretaxvaluedollarcnt))),
filled AS MATERIALIZED (
    SELECT id, name, value AS given, coalesce(
        value,
        if(regionidzip IS NULL, NULL, median(value) OVER (PARTITION BY name, regionidzip)),
        if(fips IS NULL, NULL, median(value) OVER (PARTITION BY name, fips)),
        median(value) OVER (PARTITION BY name)) AS value
    FROM cells),
wide AS (
    FROM filled PIVOT (any_value(value) FOR name IN (
        bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, yearbuilt, latitude, longitude,
        lotsizesquarefeet, taxamount, taxvaluedollarcnt, structuretaxvaluedollarcnt) GROUP BY id)),
gaps AS (
    SELECT id, list(name) AS names FROM filled WHERE given IS NULL AND value IS NOT NULL GROUP BY id)
SELECT wide.*, coalesce(array_to_string(list_filter(
    ['bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'yearbuilt', 'latitude',
     'longitude', 'lotsizesquarefeet', 'taxamount', 'taxvaluedollarcnt',
     'structuretaxvaluedollarcnt'],
    lambda name: list_contains(names, name)), ','), '') AS imputed_columns
FROM wide LEFT JOIN gaps USING (id)
