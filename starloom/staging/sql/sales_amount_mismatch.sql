SELECT
    file_name,
    line_no,
    product_name,
    order_total_amount,
    CAST(CAST(product_price AS DECIMAL(22, 2)) * product_stock_quantity AS DECIMAL(22, 2))
        AS expected,
    CAST(order_total_amount - expected AS DECIMAL(22, 2)) AS difference
FROM {{ staging/sales_feed_typed }}
WHERE difference <> 0
