WITH cells AS MATERIALIZED {model_values}, checks AS {declared_checks}, failures AS (
    SELECT c.model, check_type, c.column_name, CASE check_type
        WHEN 'not_null' THEN if(v.value IS NULL, v.occurrences, 0)
        WHEN 'unique' THEN if(v.value IS NOT NULL AND v.occurrences > 1, 1, 0)
        WHEN 'unique_combination' THEN if(v.occurrences > 1, 1, 0)
        WHEN 'accepted_values'
            THEN if(rule = 'states', v.value NOT IN {valid_states}, v.value NOT IN {valid_statuses})::INT
        WHEN 'accepted_range' THEN if(
            try_cast(v.value AS DOUBLE) NOT BETWEEN try_cast(split_part(rule, ' ', 1) AS DOUBLE)
                AND try_cast(split_part(rule, ' ', 2) AS DOUBLE),
            v.occurrences, 0)
        WHEN 'relationships' THEN if(v.value IS NOT NULL AND parent.value IS NULL, v.occurrences, 0)
        END AS failed
    FROM checks AS c
    JOIN cells AS v ON v.model = c.model AND v.column_name = c.column_name
    LEFT JOIN cells AS parent ON parent.model = rule AND parent.value = v.value
        AND parent.column_name = if(rule = 'dim_date', 'date_key', c.column_name)
    UNION ALL
    SELECT 'agg_orders', 'reconcile', unnest(['order_gmv', 'order_freight', 'order_items_qty']),
        (abs(unnest([order_gmv - gmv, order_freight - freight, order_items_qty - qty])) > 0.015)::INT
    FROM {agg_orders} JOIN (
        SELECT order_id, sum(item_gmv) AS gmv, sum(item_freight) AS freight, count(*) AS qty
        FROM {fact_order_items} GROUP BY ALL
    ) USING (order_id)
), totals AS (
    SELECT model, check_type, column_name, severity, ifnull(sum(failed), 0)::BIGINT AS failures
    FROM checks LEFT JOIN failures USING (model, check_type, column_name)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM totals
