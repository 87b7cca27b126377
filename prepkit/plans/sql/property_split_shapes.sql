WITH sizes AS (
    SELECT ceil(0.2 * count(*))::BIGINT AS test, ceil(0.3 * (count(*) - test))::BIGINT AS validate,
        count(*) - test - validate AS train
    FROM $complete_homes)
SELECT split, num_rows, 20 AS num_columns
FROM sizes UNPIVOT (num_rows FOR split IN (train, validate, test))
