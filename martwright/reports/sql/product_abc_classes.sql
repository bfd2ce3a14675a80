SELECT product_key, gmv::DOUBLE AS gmv_sum, row_number() OVER w AS rank_no,
    (sum(gmv) OVER w)::DOUBLE / (sum(gmv) OVER ())::DOUBLE AS cumulative_share,
    CASE WHEN sum(gmv) OVER w - gmv < 0.80 * sum(gmv) OVER () THEN 'A'
        WHEN sum(gmv) OVER w - gmv < 0.95 * sum(gmv) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_key, sum(item_gmv) AS gmv FROM {exact_order_items} GROUP BY ALL HAVING gmv > 0)
WINDOW w AS (ORDER BY gmv DESC, product_key)
