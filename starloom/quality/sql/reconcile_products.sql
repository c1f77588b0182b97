SELECT
    product_id,
    CASE
        WHEN v.price IS NULL THEN 'shop_only'
        WHEN s.price IS NULL THEN 'warehouse_only'
        ELSE 'different'
    END AS status,
    CASE WHEN status = 'different' THEN concat_ws(
        ',',
        if(s.category_id IS DISTINCT FROM v.category_id, 'category_id', NULL),
        if(s.supplier_id IS DISTINCT FROM v.supplier_id, 'supplier_id', NULL),
        if(s.product_name IS DISTINCT FROM v.product_name, 'product_name', NULL),
        CASE WHEN s.product_description IS DISTINCT FROM v.product_description
            THEN 'product_description' END,
        if(s.price IS DISTINCT FROM v.price, 'price', NULL)
    ) END AS differing,
    s.price AS shop_price,
    v.price AS warehouse_price
FROM shop_products AS s
FULL JOIN {{ history/open_versions }} AS v USING (product_id)
WHERE differing IS DISTINCT FROM ''
