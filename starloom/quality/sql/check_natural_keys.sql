WITH held (table_name, key_value, row_count, first_id, last_id, conflicting) AS (
    SELECT 'shop_categories', category_name, count(*), min(category_id), max(category_id),
        count(DISTINCT row(category_description)) > 1
    FROM shop_categories GROUP BY category_name
    UNION ALL
    SELECT 'shop_suppliers', supplier_name, count(*), min(supplier_id), max(supplier_id),
        count(DISTINCT row(contact_info, country)) > 1
    FROM shop_suppliers GROUP BY supplier_name
    UNION ALL
    SELECT 'shop_products', product_name, count(*), min(product_id), max(product_id),
        count(DISTINCT (category_id, supplier_id, product_description, price, stock_quantity)) > 1
    FROM shop_products GROUP BY product_name
    UNION ALL
    SELECT 'shop_customers', email, count(*), min(customer_id), max(customer_id),
        count(DISTINCT row(first_name, last_name, phone, address)) > 1
    FROM shop_customers GROUP BY email
    UNION ALL
    SELECT 'shop_employees', contact_info, count(*), min(employee_id), max(employee_id),
        count(DISTINCT row(first_name, last_name, role)) > 1
    FROM shop_employees GROUP BY contact_info
)
SELECT *
FROM held
WHERE key_value IS NOT NULL AND row_count > 1
