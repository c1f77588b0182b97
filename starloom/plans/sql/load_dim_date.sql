-- Without the columns that depend on new keys or random picks.
WITH sales AS {{ staging/sales_feed_typed }}
SELECT
    date,
    CAST(day(date) AS INTEGER) AS day,
    CAST(month(date) AS INTEGER) AS month,
    CAST(year(date) AS INTEGER) AS year,
    CAST(quarter(date) AS INTEGER) AS quarter,
    CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    date IN (SELECT order_date FROM sales) AS is_order_date
FROM (SELECT order_date AS date FROM sales UNION SELECT shipment_date FROM sales)
WHERE date IS NOT NULL
