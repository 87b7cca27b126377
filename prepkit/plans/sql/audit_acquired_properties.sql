WITH homes AS MATERIALIZED (SELECT row_number() OVER () AS home, * FROM $acquire_properties),
cells AS (
    FROM (SELECT home, fips = 6059 AS in_county, COLUMNS(* EXCLUDE (home)) IS NOT NULL
          FROM homes RIGHT JOIN (SELECT NULL::BIGINT AS home UNION ALL SELECT home FROM homes)
          USING (home))
    UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (home, in_county))))),
per_column AS (
    SELECT column_name, count(home) FILTER (NOT present) AS num_rows_missing,
        100.0 * num_rows_missing / nullif(count(home), 0) AS percent_rows_missing,
        avg((NOT present)::INTEGER) FILTER (in_county) AS fraction_missing_6059,
        count(home) FILTER (present) >= round(0.6 * count(home)) AS kept
    FROM cells GROUP BY column_name),
survivors AS (
    SELECT home FROM cells JOIN per_column USING (column_name) WHERE kept GROUP BY home
    HAVING count_if(present) >= round_even(0.75::DOUBLE * count(*), 0))
SELECT *, CASE WHEN kept THEN (
        SELECT count(*) FROM cells JOIN survivors USING (home)
        WHERE present AND cells.column_name = per_column.column_name) END AS non_null_after
FROM per_column
