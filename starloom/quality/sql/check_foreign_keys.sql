WITH broken (table_name, row_id, column_name, missing_id) AS (
    SELECT 'shop_products', product_id, 'category_id', category_id
    FROM shop_products ANTI JOIN shop_categories USING (category_id)
    UNION ALL
    SELECT 'shop_products', product_id, 'supplier_id', supplier_id
    FROM shop_products ANTI JOIN shop_suppliers USING (supplier_id)
    UNION ALL
    SELECT 'shop_inventory', inventory_id, 'product_id', product_id
    FROM shop_inventory ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'shop_orders', order_id, 'product_id', product_id
    FROM shop_orders ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'shop_orders', order_id, 'customer_id', customer_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_shipments', shipment_id, 'order_id', order_id
    FROM shop_shipments ANTI JOIN shop_orders USING (order_id)
)
SELECT * FROM broken
