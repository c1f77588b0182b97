-- Without the columns that depend on new keys or random picks.
SELECT * RENAME (customer_id AS src_customer_id)
FROM shop_customers
ANTI JOIN {{ plans/load_customers }} USING (email)
