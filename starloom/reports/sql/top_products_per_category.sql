WITH yearly AS (
    SELECT
        CAST(year(order_date) AS INTEGER) AS year,
        category_id,
        product_id,
        product_name,
        CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
        count(*) AS order_count
    FROM shop_orders
    JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT
    year,
    category_id,
    CAST(row_number() OVER ranking AS INTEGER) AS position,
    * EXCLUDE (year, category_id)
FROM yearly
WINDOW ranking AS (PARTITION BY year, category_id ORDER BY revenue DESC, product_id)
QUALIFY position <= 10
