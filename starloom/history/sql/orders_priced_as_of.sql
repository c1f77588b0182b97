SELECT order_id, o.product_id, order_date, total_amount, product_scd_id, price AS list_price
FROM shop_orders AS o
LEFT JOIN {{ history/stored_versions }} AS v
    ON v.product_id = o.product_id
    AND order_date >= coalesce(start_date, '-infinity')
    AND order_date < coalesce(end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY start_date DESC NULLS LAST, product_scd_id DESC
) = 1
