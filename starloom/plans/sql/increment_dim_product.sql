-- Without the columns that depend on new keys or random picks.
SELECT
    product_id AS src_product_id,
    product_name,
    product_description,
    price,
    category_name,
    supplier_name,
    TIMESTAMP '2025-01-01' AS start_date,
    TIMESTAMP '9999-12-31' AS end_date,
    true AS current_flag
FROM shop_products
JOIN shop_categories USING (category_id)
JOIN shop_suppliers USING (supplier_id)
WHERE product_name NOT IN (SELECT product_name FROM product_versions)
