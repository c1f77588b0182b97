WITH resolved AS (
    FROM shop_products WHERE product_name IN (SELECT product_name FROM {{ plans/filed_products }})
),
placed AS (
    SELECT
        order_id,
        min(order_id) OVER (PARTITION BY customer_id, product_id, order_date, total_amount) AS kept
    FROM shop_orders
    SEMI JOIN shop_customers USING (customer_id)
    SEMI JOIN resolved USING (product_id)
)
SELECT 'fact_orders' AS table_name, order_id AS src_id, kept AS kept_src_id, NULL AS src_order_id
FROM placed
UNION ALL
SELECT
    'fact_shipments',
    shipment_id,
    min(shipment_id) OVER (PARTITION BY kept, shipment_date, status),
    kept
FROM shop_shipments
JOIN placed USING (order_id)
WHERE shipment_date IS NOT NULL
UNION ALL
SELECT
    'fact_inventory',
    inventory_id,
    min(inventory_id) OVER (PARTITION BY product_id, quantity, location),
    NULL
FROM shop_inventory
SEMI JOIN resolved USING (product_id)
