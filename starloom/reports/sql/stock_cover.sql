WITH recent AS (
    SELECT
        product_id,
        product_name,
        CAST(coalesce(list_price, price) * 100 AS BIGINT) AS cents,
        if(cents > 0, CAST(total_amount * 100 AS BIGINT) * 10000 // cents, NULL) AS parts
    FROM {{ history/orders_priced_as_of }}
    LEFT JOIN shop_products USING (product_id)
    WHERE DATE '2025-01-01' - order_date BETWEEN 1 AND 90
)
SELECT
    product_id,
    product_name,
    CAST(coalesce(held, 0) AS BIGINT) AS on_hand,
    coalesce(sum(parts) FILTER (abs(parts) <= 10000000), 0) / 10000 AS units_sold,
    if(units_sold > 0, greatest(on_hand, 0) * 90 / units_sold, NULL) AS days_of_cover,
    count(*) FILTER (parts IS NULL) AS unpriced_orders,
    count(*) FILTER (abs(parts) > 10000000) AS implausible_orders
FROM recent
LEFT JOIN (SELECT product_id, sum(quantity) AS held FROM shop_inventory GROUP BY product_id)
    USING (product_id)
GROUP BY product_id, product_name, held
