WITH listed AS (
    SELECT
        table_name,
        min_by(column_name, ordinal_position) AS id_column,
        CAST(count(*) AS INTEGER) AS column_count
    FROM information_schema.columns
    GROUP BY table_name
),
scanned (table_name, row_count, min_id, max_id, rows_with_null) AS (
    SELECT 'shop_categories', count(*), min(category_id), max(category_id),
        count(*) - (SELECT count(*) FROM shop_categories WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_categories
    UNION ALL
    SELECT 'shop_suppliers', count(*), min(supplier_id), max(supplier_id),
        count(*) - (SELECT count(*) FROM shop_suppliers WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_suppliers
    UNION ALL
    SELECT 'shop_customers', count(*), min(customer_id), max(customer_id),
        count(*) - (SELECT count(*) FROM shop_customers WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_employees', count(*), min(employee_id), max(employee_id),
        count(*) - (SELECT count(*) FROM shop_employees WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_employees
    UNION ALL
    SELECT 'shop_products', count(*), min(product_id), max(product_id),
        count(*) - (SELECT count(*) FROM shop_products WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_products
    UNION ALL
    SELECT 'shop_inventory', count(*), min(inventory_id), max(inventory_id),
        count(*) - (SELECT count(*) FROM shop_inventory WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_inventory
    UNION ALL
    SELECT 'shop_orders', count(*), min(order_id), max(order_id),
        count(*) - (SELECT count(*) FROM shop_orders WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_shipments', count(*), min(shipment_id), max(shipment_id),
        count(*) - (SELECT count(*) FROM shop_shipments WHERE COLUMNS(*) IS NOT NULL)
    FROM shop_shipments
)
SELECT * FROM listed JOIN scanned USING (table_name)
