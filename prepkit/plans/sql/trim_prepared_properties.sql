WITH complete AS $complete_homes,
cells AS (
    FROM (SELECT logerror AS sale, * EXCLUDE (poolcnt, county, aircon, heating, home_size)
          FROM complete)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (id, sale))))),
quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY column_name),
outliers AS (
    SELECT id, sale AS logerror FROM cells JOIN quartiles USING (column_name)
    WHERE value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
SELECT *, abs(logerror) AS abs_error, if(logerror >= 0, 'positive', 'negative') AS error_sign
FROM complete ANTI JOIN outliers USING (id, logerror)
