WITH placed AS {fact_orders}
SELECT *, (SELECT count(*) FROM placed WHERE order_purchase_date_key = date_key) AS purchased_cnt,
    (SELECT count(*) FROM placed WHERE order_approved_date_key = date_key) AS approved_cnt,
    (SELECT count(*) FROM placed WHERE order_estimated_delivery_date_key = date_key) AS due_cnt,
    (SELECT count(*) FROM placed WHERE order_delivered_customer_date_key = date_key) AS delivered_cnt
FROM {dim_date}
