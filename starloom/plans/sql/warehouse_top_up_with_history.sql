WITH known AS {{ plans/load_dim_product }},
filed AS {{ plans/filed_products }},
offers AS (FROM filed QUALIFY product_id = min(product_id) OVER (PARTITION BY product_name)),
names AS (
    SELECT
        product_name,
        if(
            bool_and(coalesce(
                k.price <> o.price OR k.product_description <> o.product_description, false
            )),
            'versioned',
            'unchanged'
        ) AS action,
        count(*) AS products
    FROM known AS k
    LEFT JOIN offers AS o USING (product_name)
    GROUP BY product_name
    UNION ALL
    SELECT product_name, 'added', count(*)
    FROM filed
    ANTI JOIN known USING (product_name)
    GROUP BY product_name
),
placed AS (
    SELECT order_id, product_name, total_amount
    FROM shop_orders
    SEMI JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
),
facts (product_name, kind, amount) AS (
    SELECT product_name, 'order', total_amount FROM {{ plans/load_fact_orders }}
    UNION ALL SELECT product_name, 'order', total_amount FROM placed
    UNION ALL SELECT product_name, 'shipment', NULL FROM {{ plans/load_fact_shipments }}
    UNION ALL
    SELECT product_name, 'shipment', NULL
    FROM shop_shipments JOIN placed USING (order_id)
    WHERE shipment_date IS NOT NULL
    UNION ALL SELECT product_name, 'count', NULL FROM {{ plans/load_inventory }}
    UNION ALL
    SELECT product_name, 'count', NULL FROM shop_inventory JOIN shop_products USING (product_id)
)
SELECT
    product_name,
    action,
    products + if(action = 'versioned', 1, 0) AS versions,
    products AS current_versions,
    if(action = 'versioned', price, NULL) AS new_price,
    if(action = 'versioned', product_description, NULL) AS new_description,
    if(action = 'versioned', TIMESTAMP '2025-01-02', NULL) AS new_start_date,
    count(*) FILTER (kind = 'order') AS order_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS revenue,
    count(*) FILTER (kind = 'shipment') AS shipment_count,
    count(*) FILTER (kind = 'count') AS inventory_rows
FROM names
LEFT JOIN offers USING (product_name)
LEFT JOIN facts USING (product_name)
GROUP BY ALL
