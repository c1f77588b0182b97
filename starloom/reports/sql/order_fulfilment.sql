SELECT
    order_id,
    order_date,
    count(shipment_id) AS shipment_count,
    min(shipment_date) AS first_shipped,
    max(shipment_date) AS last_shipped,
    CAST(first_shipped - order_date AS INTEGER) AS days_to_ship,
    last(status ORDER BY shipment_id) AS latest_status
FROM shop_orders
LEFT JOIN shop_shipments USING (order_id)
GROUP BY order_id, order_date
