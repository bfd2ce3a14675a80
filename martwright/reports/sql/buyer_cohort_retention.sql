WITH placed AS (
    SELECT *, date_trunc('month', min(date_day) OVER (PARTITION BY buyer)) AS cohort FROM {buyer_orders}
), sizes AS (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM placed GROUP BY ALL)
SELECT strftime(cohort, '%Y%m')::BIGINT AS cohort_month, datediff('month', cohort, date_day) AS months_since,
    count(DISTINCT buyer) AS buyers_cnt, cohort_size, buyers_cnt / cohort_size AS retention
FROM placed JOIN sizes USING (cohort)
GROUP BY 1, 2, cohort_size
