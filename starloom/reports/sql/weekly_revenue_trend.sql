WITH weeks AS (
    SELECT
        category_id,
        CAST(date_trunc('week', order_date) AS DATE) AS week_start,
        CAST(isoyear(order_date) AS INTEGER) AS iso_year,
        CAST(weekofyear(order_date) AS INTEGER) AS week_of_year,
        CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM shop_orders
    JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT
    this.*,
    CAST(sum(if(recent.week_start = this.week_start - 7, recent.revenue, 0)) AS DECIMAL(20, 2))
        AS previous_revenue,
    CAST(sum(recent.revenue) AS DECIMAL(20, 2)) AS revenue_4_weeks
FROM weeks AS this
JOIN weeks AS recent
    ON recent.category_id = this.category_id
    AND recent.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY ALL
