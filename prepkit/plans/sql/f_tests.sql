-- The upper tail of F for a table called tested, with columns f, d1 and d2, which the enclosing
-- statement defines. It uses the textbook continued fraction (Abramowitz and Stegun 26.5.8).
WITH oriented AS (
    SELECT *, d2 / (d2 + d1 * f) < (d2 + 2) / (d1 + d2 + 4) AS direct,
        if(direct, d2, d1) / 2 AS a, if(direct, d1, d2) / 2 AS b,
        nullif(if(direct, d2, d1 * f) / (d2 + d1 * f), 0) AS x
    FROM tested),
tails AS (
    SELECT *, CASE WHEN x IS NULL THEN 0 ELSE
        exp(a * ln(x) + b * ln(1 - x) + lgamma(a + b) - lgamma(a) - lgamma(b)) / a
        / list_reduce(
            list_transform(range(600, -1, -1), lambda m: m::DOUBLE),
            lambda rest, m: 1 - (a + m) * (a + b + m) * x / (a + 2 * m) / (a + 2 * m + 1)
                / (1 + (m + 1) * (b - m - 1) * x / (a + 2 * m + 1) / (a + 2 * m + 2) / rest))
        END AS tail
    FROM oriented)
SELECT *, CASE WHEN NOT direct THEN 1 - tail WHEN direct THEN if(tail < 1e-300, 0, tail)
          END AS p_value,
    p_value <= 0.05 AS reject_null
FROM tails
