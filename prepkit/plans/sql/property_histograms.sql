WITH numbers AS (
    FROM $roll_values WHERE column_name IN (
        'bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'garagetotalsqft', 'poolcnt',
        'taxamount', 'latitude', 'longitude', 'lotsizesquarefeet', 'yearbuilt')),
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM numbers GROUP BY column_name),
bins AS (
    SELECT column_name, i::INTEGER AS bin, low + (i - 1) * ((high - low) / 5) AS lower_edge,
        if(i = 5, high, low + i * ((high - low) / 5)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 6)) AS i FROM ranges))
SELECT b.column_name, bin, lower_edge, upper_edge, count(value) AS num_rows
FROM bins b LEFT JOIN numbers n ON n.column_name = b.column_name
    AND value >= lower_edge AND (value < upper_edge OR bin = 5)
GROUP BY ALL
