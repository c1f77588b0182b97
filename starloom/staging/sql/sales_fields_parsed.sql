-- Every sales record, cleaned and typed. An invalid number or date is null.
WITH trimmed AS (
    SELECT file_name, line_no, nullif(trim(COLUMNS(* EXCLUDE (file_name, line_no)), ' '), '')
    FROM sales_feed
)
SELECT
    file_name,
    line_no,
    left(category_name, 64) AS category_name,
    category_description,
    left(product_name, 64) AS product_name,
    product_description,
    CASE WHEN product_price SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
        THEN TRY_CAST(round(TRY_CAST(product_price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
    END AS product_price,
    CASE WHEN product_stock_quantity SIMILAR TO '[+-]?[0-9]+'
        THEN TRY_CAST(product_stock_quantity AS INTEGER)
    END AS product_stock_quantity,
    CASE WHEN inventory_quantity SIMILAR TO '[+-]?[0-9]+'
        THEN TRY_CAST(inventory_quantity AS INTEGER)
    END AS inventory_quantity,
    left(inventory_location, 64) AS inventory_location,
    CASE WHEN order_date SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'
        AND order_date NOT LIKE '%/0000'
        THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
    END AS order_date,
    CASE WHEN order_total_amount SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
        THEN TRY_CAST(round(TRY_CAST(order_total_amount AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
    END AS order_total_amount,
    CASE WHEN shipment_date SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'
        AND shipment_date NOT LIKE '%/0000'
        THEN CAST(try_strptime(shipment_date, '%m/%d/%Y') AS DATE)
    END AS shipment_date,
    left(shipment_status, 32) AS shipment_status,
    trimmed.shipment_date IS NULL AS undated
FROM trimmed
