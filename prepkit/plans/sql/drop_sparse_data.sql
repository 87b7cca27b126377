WITH cells AS $roll_cells,
dense AS (
    SELECT column_name FROM cells GROUP BY column_name
    HAVING count_if(filled) >= round(0.6 * count(*)))
SELECT id, parcelid, count_if(filled)::INTEGER AS values_present, count(*)::INTEGER AS columns_kept
FROM cells JOIN dense USING (column_name) JOIN properties_2017 ON id = record
GROUP BY id, parcelid
HAVING values_present >= round_even(0.75::DOUBLE * columns_kept, 0)
