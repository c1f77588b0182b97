WITH sales AS (
    SELECT DISTINCT order_date, product_name, order_total_amount AS total_amount
    FROM {{ staging/sales_feed_typed }}
    ORDER BY ALL
    LIMIT 100
),
emails AS (SELECT DISTINCT email FROM {{ staging/party_feed_typed }})
SELECT
    CAST(row_number() OVER (ORDER BY order_date, product_name, total_amount, email) AS INTEGER)
        AS position,
    *
FROM sales, emails
QUALIFY position <= 100
