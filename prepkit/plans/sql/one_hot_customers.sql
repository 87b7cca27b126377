WITH cells AS (
    SELECT customer_id, source_column, value
    FROM mall_customers UNPIVOT INCLUDE NULLS (value FOR source_column IN (gender, segment)))
SELECT customer_id, source_column, source_column || '_' || value AS indicator,
    if(value IS NULL, NULL, dense_rank() OVER (same ORDER BY value NULLS LAST) - 1)::INTEGER
        AS position,
    (count(DISTINCT value) OVER same)::INTEGER AS num_levels
FROM cells
WINDOW same AS (PARTITION BY source_column)
