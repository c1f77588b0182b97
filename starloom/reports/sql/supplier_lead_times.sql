WITH waits AS (
    SELECT
        order_id,
        product_id,
        CAST(min(shipment_date - order_date) FILTER (shipment_date >= order_date) AS INTEGER)
            AS days
    FROM shop_orders
    LEFT JOIN shop_shipments USING (order_id)
    GROUP BY ALL
)
SELECT
    supplier_id,
    supplier_name,
    count(*) AS order_count,
    count(days) AS shipped_count,
    avg(days) AS mean_days,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM waits
JOIN shop_products USING (product_id)
JOIN shop_suppliers USING (supplier_id)
GROUP BY supplier_id, supplier_name
