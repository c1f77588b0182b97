SELECT
    product_id,
    stock_quantity,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS inventory_total,
    stock_quantity - inventory_total AS difference,
    count(DISTINCT location) AS locations
FROM shop_products
LEFT JOIN shop_inventory USING (product_id)
GROUP BY product_id, stock_quantity
HAVING difference <> 0
