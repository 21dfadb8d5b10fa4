-- uses: bill_pairs
SELECT date_trunc('month', cycle_date)::DATE AS bill_month, count(*) AS pair_count,
    sum(increase - explained)::DOUBLE / count(*) AS mean_error,
    sum(abs(increase - explained))::DOUBLE / count(*) AS mean_abs_error,
    count(*) FILTER (abs(increase - explained) <= 10) AS within_10_count,
    sum(abs(increase))::DOUBLE / count(*) AS unchanged_mean_abs_error
FROM bill_pairs
WHERE ended_count > 0
GROUP BY ALL
