SELECT * FROM (
    SELECT
        feed,
        file_name,
        line_no,
        column_name,
        raw_value,
        CASE
            WHEN value IS NULL AND column_name IN (
                'category_description', 'product_description', 'shipment_date', 'phone',
                'address', 'supplier_contact_info', 'country', 'employee_contact_info'
            ) THEN NULL
            WHEN value IS NULL THEN 'missing'
            WHEN column_name = 'product_price' AND product_price IS NULL
                OR column_name = 'order_total_amount' AND order_total_amount IS NULL
                THEN 'bad_money'
            WHEN column_name = 'product_stock_quantity' AND product_stock_quantity IS NULL
                OR column_name = 'inventory_quantity' AND inventory_quantity IS NULL
                THEN 'bad_int'
            WHEN column_name = 'order_date' AND order_date IS NULL
                OR column_name = 'shipment_date' AND shipment_date IS NULL
                THEN 'bad_date'
        END AS reason
    FROM {{ staging/feed_fields }}
    LEFT JOIN {{ staging/sales_fields_parsed }} USING (file_name, line_no)
)
WHERE reason IS NOT NULL
