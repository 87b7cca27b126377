-- The profile of a table called profiled, keyed by record, which the enclosing statement defines.
WITH kinds AS (
    FROM (SELECT typeof(first(COLUMNS(* EXCLUDE (record)))) = 'VARCHAR' FROM profiled)
    UNPIVOT (is_text FOR column_name IN (COLUMNS(*)))),
cells AS (
    SELECT *, if(is_text, NULL, text::DOUBLE) AS number
    FROM kinds LEFT JOIN (
        FROM (SELECT record, COLUMNS(* EXCLUDE (record))::VARCHAR FROM profiled)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record))))
    ) USING (column_name)),
described AS (
    SELECT column_name, count(number)::DOUBLE AS count, avg(number) AS mean,
        stddev_samp(number) AS std, min(number) AS min, quantile_cont(number, 0.25) AS q1,
        quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3, max(number) AS max
    FROM cells WHERE NOT is_text GROUP BY column_name),
binned AS (
    SELECT column_name, number, if(min = max, 5, coalesce(
        list_filter(range(1, 10), lambda i: number <= min + i * ((max - min) / 10))[1], 10)) AS bin
    FROM cells JOIN described USING (column_name))
SELECT 'info' AS section, column_name, 'non_null' AS item, count(text)::DOUBLE AS value
FROM cells GROUP BY column_name
UNION ALL
SELECT 'describe', column_name, item, value
FROM described UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL
SELECT 'nulls_by_col', column_name, 'num', count(record) - count(text)
FROM cells GROUP BY column_name
UNION ALL
SELECT 'nulls_by_col', column_name, 'percent',
    100.0 * (count(record) - count(text)) / nullif(count(record), 0)
FROM cells GROUP BY column_name
UNION ALL
SELECT 'nulls_by_row', '*', missing::VARCHAR, count(*)
FROM (SELECT count(*) - count(text) AS missing FROM cells WHERE record IS NOT NULL GROUP BY record)
GROUP BY missing
UNION ALL
SELECT 'value_counts', column_name, text, count(*)
FROM cells WHERE is_text AND text IS NOT NULL GROUP BY column_name, text
UNION ALL
SELECT 'bins', column_name, bin::VARCHAR, count(number)
FROM (SELECT column_name, unnest(range(1, 11)) AS bin FROM described WHERE count > 0)
LEFT JOIN binned USING (column_name, bin)
GROUP BY column_name, bin
