SELECT order_id, measure, summed::DOUBLE AS items_value, stored::DOUBLE AS order_value,
    (summed - stored)::DOUBLE AS diff
FROM (
    SELECT order_id, unnest(['gmv', 'freight', 'items_qty']) AS measure, unnest(sums) AS summed,
        unnest([order_gmv, order_freight, order_items_qty])::DECIMAL(30, 2) AS stored
    FROM {agg_orders@2018-09-01}
    JOIN (SELECT order_id, [sum(item_gmv), sum(item_freight), count(*)] AS sums FROM {exact_order_items} GROUP BY ALL)
        USING (order_id)
)
WHERE abs(summed - stored) > 0.01
