WITH deviations AS (
    SELECT factor, measure, level, value, avg(value) OVER (PARTITION BY factor, measure) AS overall,
        avg(value) OVER same AS own, min(value) OVER same < max(value) OVER same AS varies
    FROM $sale_pairs
    UNPIVOT (level FOR factor IN (
        fips, regionidzip, bedroomcnt, heatingorsystemtypeid, airconditioningtypeid))
    UNPIVOT (value FOR measure IN (logerror, abs_error))
    WINDOW same AS (PARTITION BY factor, measure, level)),
tested AS (
    SELECT factor, measure, count(value) AS n, count(DISTINCT level) AS num_groups,
        num_groups - 1 AS d1, n - num_groups AS d2, CASE WHEN d1 > 0 AND bool_or(varies)
        THEN sum((own - overall) ** 2) / d1 / (sum((value - own) ** 2) / d2) END AS f
    FROM (SELECT factor, unnest(['logerror', 'abs_error']) AS measure
          FROM unnest(['fips', 'regionidzip', 'bedroomcnt', 'heatingorsystemtypeid',
                       'airconditioningtypeid']) f(factor))
    LEFT JOIN deviations USING (factor, measure)
    GROUP BY factor, measure)
SELECT factor, measure, n, num_groups, f AS f_statistic, p_value, reject_null FROM $f_tests
