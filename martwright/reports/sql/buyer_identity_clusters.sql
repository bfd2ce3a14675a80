WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), links AS (SELECT DISTINCT a.person, b.person AS other FROM held AS a JOIN held AS b USING (customer_id)),
reached AS (
    SELECT person, person AS origin FROM held
    UNION SELECT other, origin FROM reached JOIN links USING (person) WHERE origin < other
), clusters AS (SELECT person, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT person AS customer_unique_id, sizes.*
FROM clusters JOIN (
    SELECT cluster_id, count(DISTINCT person) AS person_ids_cnt, count(DISTINCT customer_id) AS customer_ids_cnt
    FROM clusters JOIN held USING (person) GROUP BY ALL
) AS sizes USING (cluster_id)
