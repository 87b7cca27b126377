SELECT fips, date_trunc('month', transactiondate)::DATE AS month, count(*) AS n,
    avg(logerror) AS mean_logerror, stddev_samp(logerror) AS std_logerror,
    avg(abs(logerror)) AS mean_abs_error, count(*) FILTER (logerror >= 0) AS num_positive
FROM $stream_enrich_transactions
WHERE fips IS NOT NULL AND transactiondate IS NOT NULL AND logerror IS NOT NULL
GROUP BY ALL
