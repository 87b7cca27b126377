-- The homes that cleaning keeps, still with all their columns.
WITH filled AS MATERIALIZED (
    SELECT row_number() OVER () AS home, * REPLACE (
        coalesce(heating, 'None') AS heating, coalesce(aircon, 'None') AS aircon,
        coalesce(basementsqft, 0) AS basementsqft, coalesce(garagecarcnt, 0) AS garagecarcnt,
        coalesce(garagetotalsqft, 0) AS garagetotalsqft, coalesce(poolcnt, 0) AS poolcnt,
        coalesce(unitcnt, 1) AS unitcnt)
    FROM $acquire_properties),
cells AS (
    FROM (SELECT home, COLUMNS(* EXCLUDE (home)) IS NOT NULL FROM filled)
    UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (home))))),
dense AS (
    SELECT column_name FROM cells GROUP BY column_name
    HAVING count_if(present) >= round(0.64 * count(*))),
kept AS (
    SELECT home, count_if(present)::INTEGER AS values_present, count(*)::INTEGER AS columns_kept
    FROM cells JOIN dense USING (column_name) GROUP BY home
    HAVING values_present >= round_even(0.75::DOUBLE * columns_kept, 0))
SELECT * EXCLUDE (home) FROM filled JOIN kept USING (home)
