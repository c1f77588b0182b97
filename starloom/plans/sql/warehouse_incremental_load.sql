WITH known_names AS (SELECT product_name FROM {{ plans/load_dim_product }}),
new_products AS (
    SELECT product_name
    FROM shop_products
    SEMI JOIN shop_categories USING (category_id)
    SEMI JOIN shop_suppliers USING (supplier_id)
    ANTI JOIN known_names USING (product_name)
),
resolved AS (
    SELECT product_id
    FROM shop_products
    WHERE product_name IN (FROM known_names UNION FROM new_products)
),
new_orders AS (
    SELECT order_id, order_date
    FROM shop_orders
    SEMI JOIN shop_customers USING (customer_id)
    SEMI JOIN resolved USING (product_id)
),
new_shipments AS (
    SELECT shipment_date
    FROM shop_shipments
    SEMI JOIN new_orders USING (order_id)
    WHERE shipment_date IS NOT NULL
),
new_dates AS (
    SELECT order_date FROM new_orders
    UNION SELECT shipment_date FROM new_shipments
    EXCEPT SELECT date FROM {{ plans/load_dim_date }}
),
added (table_name, rows_added) AS (
    SELECT 'dim_category', count(*) FROM {{ plans/increment_dim_category }}
    UNION ALL SELECT 'dim_supplier', count(*) FROM {{ plans/increment_dim_supplier }}
    UNION ALL SELECT 'dim_customer', count(*) FROM {{ plans/increment_dim_customer }}
    UNION ALL SELECT 'dim_employee', count(*) FROM {{ plans/increment_dim_employee }}
    UNION ALL SELECT 'dim_product', count(*) FROM new_products
    UNION ALL SELECT 'dim_date', count(*) FROM new_dates
    UNION ALL SELECT 'fact_orders', count(*) FROM new_orders
    UNION ALL SELECT 'fact_shipments', count(*) FROM new_shipments
    UNION ALL
    SELECT 'fact_inventory', count(*) FROM shop_inventory SEMI JOIN resolved USING (product_id)
)
SELECT table_name, row_count AS rows_before, rows_added, CAST(0 AS BIGINT) AS rows_added_again
FROM {{ plans/warehouse_full_load }}
JOIN added USING (table_name)
