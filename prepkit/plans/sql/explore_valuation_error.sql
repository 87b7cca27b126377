WITH complete AS (SELECT county, age, logerror, abs(logerror) AS abs_error FROM $complete_homes),
pearson AS (
    SELECT county, count(age) AS n, CASE
        WHEN n >= 3 AND count(DISTINCT age) > 1 AND count(DISTINCT abs_error) > 1
        THEN corr(age, abs_error) END AS r
    FROM (VALUES ('LA County'), ('Orange County'), ('Ventura County')) c(county)
    LEFT JOIN complete USING (county) GROUP BY county),
deviations AS (
    SELECT *, avg(value) OVER (PARTITION BY subject) AS overall, avg(value) OVER same AS own,
        min(value) OVER same < max(value) OVER same AS varies
    FROM complete UNPIVOT (value FOR subject IN (abs_error, logerror))
    WINDOW same AS (PARTITION BY subject, county)),
anova AS (
    SELECT subject, count(value) AS n, count(DISTINCT county) AS k,
        CASE WHEN k > 1 AND bool_or(varies)
        THEN sum((own - overall) ** 2) / (k - 1) / (sum((value - own) ** 2) / (n - k)) END AS f
    FROM (VALUES ('abs_error'), ('logerror')) m(subject)
    LEFT JOIN deviations USING (subject) GROUP BY subject),
tested AS (
    SELECT 'pearson' AS test, county AS subject, n, r AS statistic,
        if(1 - abs(r) <= 1e-12, 'inf'::DOUBLE, r * r * (n - 2) / (1 - r * r)) AS f,
        1 AS d1, n - 2 AS d2
    FROM pearson
    UNION ALL SELECT 'anova', subject, n, f, f, k - 1, n - k FROM anova)
SELECT test, subject, n, statistic, p_value, reject_null FROM $f_tests
