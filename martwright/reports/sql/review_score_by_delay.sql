SELECT CASE WHEN NOT is_delivered THEN 'undelivered' WHEN delivery_delay_days IS NULL THEN 'no_estimate'
        WHEN is_delivered_on_time THEN 'on_time' WHEN delivery_delay_days >= -3 THEN 'late_1_3'
        WHEN delivery_delay_days >= -7 THEN 'late_4_7' ELSE 'late_8_plus' END AS outcome,
    count(*) AS reviews_cnt, count(DISTINCT order_id) AS orders_cnt, avg(review_score) AS avg_score,
    count(*) FILTER (review_score IN (1, 2)) / count(*) AS low_score_share
FROM (
    SELECT DISTINCT ON (review_id) * FROM raw_order_reviews WHERE review_id IS NOT NULL
    ORDER BY load_date DESC, ingestion_ts DESC, source_file DESC, COLUMNS(*) DESC NULLS LAST
)
JOIN {fact_orders} USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
