SELECT
    file_name,
    line_no,
    product_name,
    min(product_id) AS product_id,
    count(product_id) AS match_count
FROM (
    SELECT file_name, line_no, left(nullif(trim(product_name, ' '), ''), 64) AS product_name
    FROM sales_feed
)
LEFT JOIN shop_products USING (product_name)
GROUP BY file_name, line_no, product_name
