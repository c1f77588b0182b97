-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT product_name, inventory_quantity AS quantity, inventory_location AS location
FROM {{ staging/sales_feed_typed }}
WHERE EXISTS (FROM {{ staging/party_feed_typed }})
