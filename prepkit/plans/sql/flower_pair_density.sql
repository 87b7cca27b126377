WITH numbers AS (
    SELECT *, min(value) OVER same AS low, max(value) OVER same AS high
    FROM flowers UNPIVOT (value FOR name IN (sepal_length, sepal_width, petal_length, petal_width))
    WHERE NOT isnan(value)
    WINDOW same AS (PARTITION BY name)),
binned AS (
    SELECT flower_id, name, if(low = high, 3, coalesce(
        list_filter([1, 2, 3, 4], lambda i: value < low + i * ((high - low) / 5))[1], 5)) AS bin
    FROM numbers)
SELECT x.name AS column_x, y.name AS column_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS num_rows
FROM binned x JOIN binned y ON x.flower_id = y.flower_id AND x.name <= y.name
GROUP BY ALL
