WITH RECURSIVE members AS {basket_members}, edges AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS weight
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), nodes AS (
    SELECT product_id, count(*) AS neighbours_cnt, sum(weight)::BIGINT AS weight_sum, count(*) OVER () AS n
    FROM edges GROUP BY product_id
), scores AS (
    SELECT 0 AS iteration, product_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * weight / weight_sum)
    FROM scores JOIN nodes USING (product_id) JOIN edges USING (product_id)
    WHERE iteration < 10 GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbours_cnt, weight_sum, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 10
