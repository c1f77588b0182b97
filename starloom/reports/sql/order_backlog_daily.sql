SELECT
    day,
    category_id,
    count(*) AS waiting_orders,
    CAST(sum(total_amount) AS DECIMAL(20, 2)) AS waiting_amount,
    count(*) FILTER (day - order_date >= 7) AS overdue_orders,
    min(order_date) AS oldest_order_date
FROM shop_orders
JOIN shop_products USING (product_id)
LEFT JOIN (SELECT order_id, min(shipment_date) AS shipped FROM shop_shipments GROUP BY order_id)
    USING (order_id)
JOIN (SELECT DISTINCT order_date AS day FROM shop_orders)
    ON order_date <= day AND day < coalesce(shipped, DATE 'infinity')
GROUP BY day, category_id
