WITH measures AS (
    SELECT row_number() OVER () AS home,
        * EXCLUDE (id, poolcnt, county, aircon, heating, home_size, error_sign)
    FROM $trim_prepared_properties),
cells AS MATERIALIZED (
    FROM (FROM measures UNION ALL BY NAME SELECT 0 AS home)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (home)))))
SELECT a.name AS col_a, b.name AS col_b, count(a.value) AS n,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
         THEN corr(a.value, b.value) END AS r
FROM cells a JOIN cells b USING (home)
GROUP BY col_a, col_b
