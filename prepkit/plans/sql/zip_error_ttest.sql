WITH pairs AS (FROM $sale_pairs WHERE logerror IS NOT NULL),
zips AS (
    SELECT regionidzip, count(*) AS n, avg(logerror) AS mean_logerror,
        (SELECT avg(logerror) FROM pairs) AS overall_mean,
        if(count(DISTINCT logerror) > 1, stddev_samp(logerror), NULL) AS std
    FROM pairs WHERE regionidzip IS NOT NULL GROUP BY regionidzip),
tested AS (
    SELECT *, (mean_logerror - overall_mean) / (std / sqrt(n)) AS t_statistic,
        t_statistic * t_statistic AS f, 1 AS d1, n - 1 AS d2
    FROM zips)
SELECT regionidzip, n, mean_logerror, overall_mean, t_statistic, p_value,
    CASE WHEN reject_null THEN if(t_statistic > 0, 'higher', 'lower')
         WHEN NOT reject_null THEN 'not_significant' END AS verdict
FROM $f_tests
