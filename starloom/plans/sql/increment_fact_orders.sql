-- Without the columns that depend on new keys or random picks.
SELECT
    order_id AS src_order_id,
    if(order_date < DATE '2024-10-01', 1, 2) AS load_run,
    email,
    product_id,
    product_name,
    order_date,
    total_amount
FROM shop_orders
JOIN shop_customers USING (customer_id)
JOIN {{ history/open_versions }} USING (product_id)
