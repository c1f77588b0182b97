-- Without the columns that depend on new keys or random picks.
SELECT
    inventory_id AS src_inventory_id,
    if(product_id IN (SELECT product_id FROM product_versions WHERE current_flag), 1, 2)
        AS load_run,
    product_id,
    quantity,
    location
FROM shop_inventory
WHERE load_run = 1 OR product_id IN (SELECT product_id FROM shop_products)
