WITH monthly AS (SELECT * FROM {agg_seller_monthly} WHERE year_month IS NOT NULL AND gmv_sum IS NOT NULL)
SELECT m.year_month, m.seller_key, m.gmv_sum,
    rank() OVER (PARTITION BY m.year_month ORDER BY m.gmv_sum DESC) AS gmv_rank,
    m.gmv_sum / nullif(round(sum(m.gmv_sum) OVER (PARTITION BY m.year_month), 2), 0) AS gmv_share,
    p.gmv_sum AS previous_gmv, if(p.gmv_sum > 0, round(m.gmv_sum - p.gmv_sum, 2) / p.gmv_sum, NULL) AS growth
FROM monthly AS m
LEFT JOIN monthly AS p ON p.seller_key = m.seller_key AND p.year * 12 + p.month + 1 = m.year * 12 + m.month
