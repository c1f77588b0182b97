SELECT
    CASE grouping(category_name, year, quarter)
        WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'category' ELSE 'total'
    END AS level,
    category_name,
    year,
    quarter,
    count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
    count(DISTINCT customer_id) AS buyers
FROM (
    SELECT
        *,
        CAST(year(order_date) AS INTEGER) AS year,
        CAST(quarter(order_date) AS INTEGER) AS quarter
    FROM shop_orders
)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
GROUP BY ROLLUP (category_name, year, quarter)
HAVING count(*) > 0
