SELECT md5(coalesce(customer_id, {null_id_token})) AS customer_key, * FROM {int_customers_latest}
