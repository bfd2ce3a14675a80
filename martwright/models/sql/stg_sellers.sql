SELECT * REPLACE (
    nullif(lower(regexp_replace(seller_city, {outer_white_space}, '', 'g')), '') AS seller_city,
    nullif(upper(regexp_replace(seller_state, {outer_white_space}, '', 'g')), '') AS seller_state
)
FROM raw_sellers
