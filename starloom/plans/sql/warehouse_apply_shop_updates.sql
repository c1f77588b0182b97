WITH targets AS (
    SELECT
        product_id,
        product_name,
        CASE
            WHEN product_name IN (SELECT product_name FROM {{ plans/load_dim_product }})
                THEN 'named ' || product_name
            WHEN product_id IN (SELECT product_id FROM {{ plans/filed_products }})
                THEN 'made from ' || product_id
        END AS target
    FROM shop_products
),
judged AS (
    SELECT
        *,
        CASE
            WHEN target IS NULL THEN 'no_product'
            WHEN category_name IS NULL THEN 'no_category'
            WHEN supplier_name IS NULL THEN 'no_supplier'
            WHEN change_ts < TIMESTAMP '2025-01-01' THEN 'stale'
            ELSE 'applied'
        END AS outcome
    FROM {{ history/distinct_updates }}
    LEFT JOIN targets USING (product_id)
    LEFT JOIN shop_categories USING (category_id)
    LEFT JOIN shop_suppliers USING (supplier_id)
)
SELECT
    update_id,
    outcome,
    arg_max(price, update_id) OVER (PARTITION BY target, change_ts) AS price_then,
    product_name,
    first(price) OVER newest_first AS price,
    first(product_description) OVER newest_first AS product_description,
    first(category_name) OVER newest_first AS category_name,
    first(supplier_name) OVER newest_first AS supplier_name
FROM judged
WHERE outcome = 'applied'
WINDOW newest_first AS (PARTITION BY target ORDER BY change_ts DESC, update_id DESC)
UNION ALL BY NAME
SELECT update_id, outcome FROM judged WHERE outcome <> 'applied'
