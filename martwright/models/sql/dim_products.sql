SELECT md5(coalesce(product_id, {null_id_token})) AS product_key, * FROM {int_products_latest}
