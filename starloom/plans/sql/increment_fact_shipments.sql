-- Without the columns that depend on new keys or random picks.
SELECT
    shipment_id AS src_shipment_id,
    if(order_date < DATE '2024-10-01', 1, 2) AS load_run,
    order_id AS src_order_id,
    shipment_date,
    status
FROM shop_shipments
JOIN shop_orders USING (order_id)
WHERE shipment_date IS NOT NULL
