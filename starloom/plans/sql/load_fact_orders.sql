-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT product_name, order_date, total_amount
FROM {{ plans/load_shop_orders_and_shipments }}
