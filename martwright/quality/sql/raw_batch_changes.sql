WITH versions AS (
    SELECT model, key_id, order_item_id, load_date, arg_max(content, precedence) AS content
    FROM {staged_versions} GROUP BY ALL
), counts AS (
    SELECT model, load_date, count(*) FILTER (earlier IS NULL) AS new_cnt,
        count(*) FILTER (earlier <> content) AS changed_cnt, count(*) FILTER (earlier = content) AS unchanged_cnt
    FROM (
        SELECT *, lag(content) OVER (PARTITION BY model, key_id, order_item_id ORDER BY load_date) AS earlier
        FROM versions
    )
    GROUP BY ALL
)
SELECT *, (sum(new_cnt) OVER (PARTITION BY model ORDER BY load_date))::BIGINT AS known_cnt FROM counts
