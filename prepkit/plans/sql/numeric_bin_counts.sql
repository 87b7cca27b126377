WITH numbers AS $roll_values,
ranges AS (
    SELECT column_name, min(value) = max(value) AS constant,
        if(constant, if(min(value) = 0, 0.001, 0.001 * abs(min(value))), 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM numbers GROUP BY column_name),
bins AS (
    SELECT column_name, constant, i::INTEGER AS bin,
        if(i = 1 AND NOT constant, low - 0.001 * (high - low),
           low + (i - 1) * ((high - low) / 10)) AS lower_edge,
        if(i = 10, high, low + i * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS i FROM ranges))
SELECT b.column_name, bin, lower_edge, upper_edge, count(value) AS num_rows
FROM bins b LEFT JOIN numbers n ON n.column_name = b.column_name
    AND if(constant, bin = 5, value > lower_edge AND value <= upper_edge)
GROUP BY ALL
