SELECT
    location,
    category_id,
    count(DISTINCT product_id) AS products,
    CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(quantity * CAST(price AS DECIMAL(22, 2))) AS DECIMAL(32, 2)) AS stock_value
FROM shop_inventory
LEFT JOIN {{ history/open_versions }} USING (product_id)
GROUP BY location, category_id
