WITH members AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_orders
    GROUP BY customer_id
)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM shop_orders
JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
