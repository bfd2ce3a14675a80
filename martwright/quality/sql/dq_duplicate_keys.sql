SELECT model, key_id, order_item_id, load_date, count(*) AS row_cnt, count(DISTINCT content) AS variant_cnt
FROM {staged_versions} GROUP BY ALL HAVING count(*) > 1
