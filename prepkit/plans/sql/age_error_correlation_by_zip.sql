WITH tested AS (
    SELECT regionidzip, count(*) AS n,
        CASE WHEN n >= 3 AND count(DISTINCT age) > 1 AND count(DISTINCT abs_error) > 1
             THEN corr(age, abs_error) END AS r,
        if(1 - abs(r) <= 1e-12, 'inf'::DOUBLE, r * r * (n - 2) / (1 - r * r)) AS f,
        1 AS d1, n - 2 AS d2
    FROM $sale_pairs
    WHERE regionidzip IS NOT NULL AND age IS NOT NULL AND logerror IS NOT NULL
    GROUP BY regionidzip)
SELECT regionidzip, n, r, p_value, reject_null FROM $f_tests
