SELECT
    customer_id,
    count(order_id) AS order_count,
    count(DISTINCT order_date) AS order_days,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
    min(order_date) AS first_order,
    max(order_date) AS last_order,
    CAST(DATE '2025-01-01' - last_order AS INTEGER) AS days_since_last,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM shop_customers
LEFT JOIN shop_orders USING (customer_id)
GROUP BY customer_id
