SELECT md5(coalesce(seller_id, {null_id_token})) AS seller_key, * FROM {int_sellers_latest}
