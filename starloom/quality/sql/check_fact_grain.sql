WITH entries (table_name, row_id, original_id, copies) AS (
    SELECT 'shop_orders', order_id, min(order_id) OVER twins, count(*) OVER twins
    FROM shop_orders
    WINDOW twins AS (PARTITION BY customer_id, product_id, order_date, total_amount)
    UNION ALL
    SELECT 'shop_shipments', shipment_id, min(shipment_id) OVER twins, count(*) OVER twins
    FROM shop_shipments
    WINDOW twins AS (PARTITION BY order_id, shipment_date, status)
    UNION ALL
    SELECT 'shop_inventory', inventory_id, min(inventory_id) OVER twins, count(*) OVER twins
    FROM shop_inventory
    WINDOW twins AS (PARTITION BY product_id, quantity, location)
)
SELECT *
FROM entries
WHERE row_id > original_id
