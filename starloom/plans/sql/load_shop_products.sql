-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT
    category_name,
    product_name,
    product_description,
    product_price AS price,
    product_stock_quantity AS stock_quantity
FROM {{ staging/sales_feed_typed }}
WHERE EXISTS (FROM {{ staging/party_feed_typed }})
