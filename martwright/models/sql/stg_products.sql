SELECT *
    REPLACE (
        nullif(lower(regexp_replace(product_category_name, {outer_white_space}, '', 'g')), '') AS product_category_name
    )
    RENAME (product_name_lenght AS product_name_length, product_description_lenght AS product_description_length)
FROM raw_products
