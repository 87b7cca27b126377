WITH variables AS (
    SELECT ['bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'garagetotalsqft',
            'taxamount', 'latitude', 'longitude', 'lotsizesquarefeet', 'age', 'logerror',
            'abs_error'] AS names, unnest(range(121)) AS cell),
points AS (
    SELECT cell, v[cell // 11 + 1] AS x, v[cell % 11 + 1] AS y
    FROM (SELECT [bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, garagetotalsqft, taxamount,
                  latitude, longitude, lotsizesquarefeet, age, logerror, abs_error] AS v,
              unnest(range(121)) AS cell
          FROM $sale_pairs)
    WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT names[cell // 11 + 1] AS col_a, names[cell % 11 + 1] AS col_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM variables LEFT JOIN points USING (cell)
GROUP BY col_a, col_b
