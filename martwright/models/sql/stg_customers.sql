SELECT * REPLACE (
    nullif(lower(regexp_replace(customer_city, {outer_white_space}, '', 'g')), '') AS customer_city,
    nullif(upper(regexp_replace(customer_state, {outer_white_space}, '', 'g')), '') AS customer_state
)
FROM raw_customers
