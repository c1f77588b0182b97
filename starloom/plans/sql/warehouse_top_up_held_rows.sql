-- A fault is written as its reason and its column, with a space between them.
WITH categories AS (
    SELECT *, if(length(category_name) > 64, 'too_long category_name', NULL) AS fault
    FROM shop_categories
),
suppliers AS (
    SELECT *, CASE
        WHEN length(supplier_name) > 64 THEN 'too_long supplier_name'
        WHEN length(contact_info) > 64 THEN 'too_long contact_info'
        WHEN length(country) > 64 THEN 'too_long country'
    END AS fault
    FROM shop_suppliers
),
customers AS (
    SELECT *, CASE
        WHEN length(first_name) > 32 THEN 'too_long first_name'
        WHEN length(last_name) > 32 THEN 'too_long last_name'
        WHEN length(email) > 64 THEN 'too_long email'
        WHEN length(phone) > 32 THEN 'too_long phone'
        WHEN length(address) > 64 THEN 'too_long address'
    END AS fault
    FROM shop_customers
),
employees AS (
    SELECT *, CASE
        WHEN length(first_name) > 32 THEN 'too_long first_name'
        WHEN length(last_name) > 32 THEN 'too_long last_name'
        WHEN length(role) > 32 THEN 'too_long role'
        WHEN length(contact_info) > 64 THEN 'too_long contact_info'
    END AS fault
    FROM shop_employees
),
products AS (
    SELECT product_id, product_name, CASE
        WHEN length(product_name) > 64 THEN 'too_long product_name'
        WHEN category_name IS NULL THEN 'missing_parent category_id'
        WHEN supplier_name IS NULL THEN 'missing_parent supplier_id'
        WHEN category_name NOT IN (SELECT category_name FROM categories WHERE fault IS NULL)
            THEN 'held_parent category_id'
        WHEN supplier_name NOT IN (SELECT supplier_name FROM suppliers WHERE fault IS NULL)
            THEN 'held_parent supplier_id'
    END AS fault
    FROM shop_products
    LEFT JOIN shop_categories USING (category_id)
    LEFT JOIN shop_suppliers USING (supplier_id)
),
inventory AS (
    SELECT inventory_id, CASE
        WHEN length(location) > 64 THEN 'too_long location'
        WHEN product_name IS NULL THEN 'missing_parent product_id'
        WHEN product_name NOT IN (SELECT product_name FROM products WHERE fault IS NULL)
            THEN 'held_parent product_id'
    END AS fault
    FROM shop_inventory
    LEFT JOIN shop_products USING (product_id)
),
placed AS (
    SELECT order_id, CASE
        WHEN email IS NULL THEN 'missing_parent customer_id'
        WHEN product_name IS NULL THEN 'missing_parent product_id'
        WHEN email NOT IN (SELECT email FROM customers WHERE fault IS NULL)
            THEN 'held_parent customer_id'
        WHEN product_name NOT IN (SELECT product_name FROM products WHERE fault IS NULL)
            THEN 'held_parent product_id'
    END AS fault
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_products USING (product_id)
),
shipments AS (
    SELECT shipment_id, CASE
        WHEN length(status) > 32 THEN 'too_long status'
        WHEN shipment_date IS NULL THEN 'no_date shipment_date'
        WHEN order_id NOT IN (SELECT order_id FROM placed) THEN 'missing_parent order_id'
        WHEN order_id IN (SELECT order_id FROM placed WHERE fault IS NOT NULL)
            THEN 'held_parent order_id'
    END AS fault
    FROM shop_shipments
),
faults (table_name, row_id, fault) AS (
    SELECT 'shop_categories', category_id, fault FROM categories
    UNION ALL SELECT 'shop_suppliers', supplier_id, fault FROM suppliers
    UNION ALL SELECT 'shop_customers', customer_id, fault FROM customers
    UNION ALL SELECT 'shop_employees', employee_id, fault FROM employees
    UNION ALL SELECT 'shop_products', product_id, fault FROM products
    UNION ALL SELECT 'shop_inventory', inventory_id, fault FROM inventory
    UNION ALL SELECT 'shop_orders', order_id, fault FROM placed
    UNION ALL SELECT 'shop_shipments', shipment_id, fault FROM shipments
)
SELECT
    table_name,
    row_id,
    split_part(fault, ' ', 1) AS reason,
    split_part(fault, ' ', 2) AS column_name
FROM faults
WHERE fault IS NOT NULL
