-- Without the columns that depend on new keys or random picks.
WITH matched AS (
    SELECT
        shop.*,
        v.product_scd_id,
        v.product_scd_id IS NULL OR shop.price <> v.price
            OR coalesce(shop.product_description <> v.product_description, false) AS versioned
    FROM shop_products AS shop
    LEFT JOIN {{ history/open_versions }} AS v USING (product_id)
)
SELECT
    'stored' AS origin,
    product_scd_id AS origin_id,
    v.product_id,
    if(NOT versioned, m.category_id, v.category_id) AS category_id,
    if(NOT versioned, m.supplier_id, v.supplier_id) AS supplier_id,
    if(NOT versioned, m.product_name, v.product_name) AS product_name,
    if(NOT versioned, m.product_description, v.product_description) AS product_description,
    v.price,
    start_date,
    if(versioned, TIMESTAMP '2025-01-01', end_date) AS end_date,
    if(versioned, false, current_flag) AS current_flag
FROM {{ history/stored_versions }} AS v
LEFT JOIN matched AS m USING (product_scd_id)
UNION ALL
SELECT
    'shop', product_id, product_id, category_id, supplier_id, product_name, product_description,
    price, TIMESTAMP '2025-01-01', TIMESTAMP '9999-12-31', true
FROM matched
WHERE versioned
