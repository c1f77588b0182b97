SELECT
    order_id,
    order_date,
    total_amount,
    email,
    product_name,
    category_name,
    supplier_name,
    country,
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(quarter(order_date) AS INTEGER) AS quarter,
    CAST(month(order_date) AS INTEGER) AS month,
    CAST(weekofyear(order_date) AS INTEGER) AS week_of_year
FROM shop_orders
JOIN shop_customers USING (customer_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
JOIN shop_suppliers USING (supplier_id)
