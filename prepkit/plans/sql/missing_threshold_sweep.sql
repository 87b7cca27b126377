WITH cells AS $roll_cells,
choices AS (
    SELECT *, present >= round_even(required_percent * total / 100, 0) AS kept
    FROM (SELECT column_name, count(*) FILTER (filled) AS present, count(filled) AS total,
              unnest([50, 60, 64, 95]) AS required_percent
          FROM $roll_columns LEFT JOIN cells USING (column_name) GROUP BY column_name)),
settings AS (
    SELECT required_percent, count_if(kept)::INTEGER AS columns_kept,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT kept), '') AS dropped
    FROM choices GROUP BY required_percent),
records AS (
    SELECT required_percent, count_if(filled) AS present
    FROM cells JOIN choices USING (column_name) WHERE kept GROUP BY required_percent, record)
SELECT required_percent, columns_kept,
    count(*) FILTER (present >= round_even(0.75::DOUBLE * columns_kept, 0)) AS rows_kept,
    count(*) FILTER (present = columns_kept) AS complete_rows, dropped AS dropped_columns
FROM settings LEFT JOIN records USING (required_percent)
GROUP BY required_percent, columns_kept, dropped
