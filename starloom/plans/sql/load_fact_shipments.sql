-- Without the columns that depend on new keys or random picks.
SELECT *
FROM {{ plans/load_shop_orders_and_shipments }}
WHERE shipment_date IS NOT NULL
