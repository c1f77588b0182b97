-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT
    product_name,
    order_date,
    order_total_amount AS total_amount,
    shipment_date,
    shipment_status AS status
FROM {{ staging/sales_feed_typed }}
WHERE EXISTS (FROM {{ staging/party_feed_typed }})
